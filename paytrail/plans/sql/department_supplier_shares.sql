-- needs: ledger
WITH s AS (SELECT department, supplier, count(*) AS transactions, sum(amount) AS spend FROM ledger GROUP BY ALL),
d AS (SELECT department, sum(transactions) AS n, sum(spend) AS total FROM s GROUP BY ALL)
SELECT s.department, s.supplier, CAST(s.transactions AS BIGINT) AS transactions,
       CAST(s.spend AS DECIMAL(28,2)) AS spend,
       CAST(s.spend AS DOUBLE) / nullif(CAST(d.total AS DOUBLE), 0) AS spend_share,
       CAST(s.transactions AS DOUBLE) / d.n AS txn_share
FROM s JOIN d USING (department)
