-- needs: ledger
WITH r AS (
  SELECT department, count(*) AS ids, sum(n) AS occ FROM (
    SELECT department, transaction_number, count(*) AS n FROM ledger GROUP BY ALL HAVING count(*) > 1)
  GROUP BY department)
SELECT l.department, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amounts,
       CAST(count(*) FILTER (WHERE expense_type = '') AS BIGINT) AS empty_expense_type,
       CAST(count(*) FILTER (WHERE supplier = '') AS BIGINT) AS empty_supplier,
       CAST(count(*) FILTER (WHERE description = '') AS BIGINT) AS description_empty,
       CAST(count(*) FILTER (WHERE length(description) < 10) AS BIGINT) AS description_short,
       CAST(count(DISTINCT supplier) AS BIGINT) AS unique_suppliers,
       CAST(coalesce(any_value(r.ids), 0) AS BIGINT) AS repeated_ids,
       CAST(coalesce(any_value(r.occ), 0) AS BIGINT) AS repeated_occurrences
FROM ledger l LEFT JOIN r ON l.department = r.department GROUP BY l.department
