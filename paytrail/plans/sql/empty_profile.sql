-- needs: ledger
SELECT field, empties, coalesce(CAST(empties AS DOUBLE) / nullif(n, 0) * 100, 0.0) AS pct FROM (
  SELECT 'department' AS field, CAST(count(*) FILTER (WHERE department = '') AS BIGINT) AS empties, count(*) AS n FROM ledger
  UNION ALL SELECT 'expense_type', CAST(count(*) FILTER (WHERE expense_type = '') AS BIGINT), count(*) FROM ledger
  UNION ALL SELECT 'supplier', CAST(count(*) FILTER (WHERE supplier = '') AS BIGINT), count(*) FROM ledger)
