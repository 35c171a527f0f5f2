-- needs: ledger
WITH near AS (
  SELECT DISTINCT department, lower(trim(expense_type, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS folded FROM expense_type_rules),
exact_map AS (SELECT department, expense_type, min(category) AS category FROM expense_type_rules GROUP BY ALL)
SELECT l.department, l.expense_type, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(l.amount) AS DECIMAL(28,2)) AS total_spend,
       any_value(e.category) AS mapped_category,
       any_value(e.category) IS NULL AND bool_or(n.folded IS NOT NULL) AS near_miss
FROM ledger l
LEFT JOIN exact_map e ON e.department = l.department AND e.expense_type = l.expense_type
LEFT JOIN near n ON n.department = l.department AND n.folded = lower(trim(l.expense_type, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)))
GROUP BY l.department, l.expense_type
