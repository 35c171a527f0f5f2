-- needs: ledger
SELECT field, nulls, coalesce(CAST(nulls AS DOUBLE) / nullif(n, 0) * 100, 0.0) AS pct FROM (
  SELECT 'department' AS field, CAST(count(*) FILTER (WHERE department IS NULL) AS BIGINT) AS nulls, count(*) AS n FROM ledger
  UNION ALL SELECT 'date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT), count(*) FROM ledger
  UNION ALL SELECT 'amount', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT), count(*) FROM ledger
  UNION ALL SELECT 'supplier', CAST(count(*) FILTER (WHERE supplier IS NULL) AS BIGINT), count(*) FROM ledger)
