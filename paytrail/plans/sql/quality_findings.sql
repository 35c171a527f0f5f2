-- needs: ledger
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE department IS NULL) AS nd, count(*) FILTER (WHERE date IS NULL) AS ndt,
    count(*) FILTER (WHERE amount IS NULL) AS na, count(*) FILTER (WHERE supplier IS NULL) AS ns,
    count(*) FILTER (WHERE department = '') AS ed, count(*) FILTER (WHERE expense_type = '') AS ee,
    count(*) FILTER (WHERE supplier = '') AS es, count(*) FILTER (WHERE amount < 0) AS neg,
    count(*) FILTER (WHERE amount = 0) AS zero FROM ledger),
r AS (SELECT count(*) AS ids, coalesce(sum(k), 0) AS occ FROM (SELECT count(*) AS k FROM ledger GROUP BY transaction_number HAVING count(*) > 1)),
items AS (
  SELECT 'issue' AS level, 'null' AS "check", 'department' AS field, nd AS count, nd AS basis FROM c
  UNION ALL SELECT 'issue', 'null', 'date', ndt, ndt FROM c
  UNION ALL SELECT 'issue', 'null', 'amount', na, na FROM c
  UNION ALL SELECT 'issue', 'null', 'supplier', ns, ns FROM c
  UNION ALL SELECT 'warning', 'empty', 'department', ed, ed FROM c
  UNION ALL SELECT 'warning', 'empty', 'expense_type', ee, ee FROM c
  UNION ALL SELECT 'warning', 'empty', 'supplier', es, es FROM c
  UNION ALL SELECT 'warning', 'negative', 'amount', neg, neg FROM c
  UNION ALL SELECT 'warning', 'zero', 'amount', zero, zero FROM c
  UNION ALL SELECT 'warning', 'repeated_id', 'transaction_number', ids, occ FROM r)
SELECT level, "check", field, CAST(count AS BIGINT) AS count,
       coalesce(CAST(basis AS DOUBLE) / nullif((SELECT n FROM c), 0) * 100, 0.0) AS pct,
       CASE "check"
         WHEN 'null' THEN field || ': ' || format('{:,}', count) || ' null values (' || format('{:.2f}', coalesce(CAST(basis AS DOUBLE) / nullif((SELECT n FROM c), 0) * 100, 0.0)) || '%)'
         WHEN 'empty' THEN field || ': ' || format('{:,}', count) || ' empty strings (' || format('{:.2f}', coalesce(CAST(basis AS DOUBLE) / nullif((SELECT n FROM c), 0) * 100, 0.0)) || '%)'
         WHEN 'negative' THEN 'Negative amounts: ' || format('{:,}', count) || ' (' || format('{:.2f}', coalesce(CAST(basis AS DOUBLE) / nullif((SELECT n FROM c), 0) * 100, 0.0)) || '%) - likely refunds'
         WHEN 'zero' THEN 'Zero amounts: ' || format('{:,}', count) || ' (' || format('{:.2f}', coalesce(CAST(basis AS DOUBLE) / nullif((SELECT n FROM c), 0) * 100, 0.0)) || '%)'
         ELSE 'Duplicate transaction numbers: ' || format('{:,}', count) || ' IDs with ' || format('{:,}', basis) || ' total occurrences' END AS message
FROM items WHERE count > 0
