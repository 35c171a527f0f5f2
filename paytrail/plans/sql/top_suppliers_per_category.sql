-- needs: classified
WITH a AS (SELECT category, supplier, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS spend
           FROM classified GROUP BY ALL)
SELECT category, rank, supplier, transactions, spend FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY spend DESC, supplier) AS INTEGER) AS rank FROM a)
WHERE rank <= 5
