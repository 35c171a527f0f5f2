-- needs: ledger
WITH a AS (SELECT department, supplier, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS spend
           FROM ledger GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY department ORDER BY spend DESC, supplier) AS INTEGER) AS rank,
             sum(spend) OVER (PARTITION BY department) AS dept_spend FROM a)
SELECT department, rank, supplier, transactions, spend,
       coalesce(CAST(spend AS DOUBLE) / nullif(CAST(dept_spend AS DOUBLE), 0) * 100, 0.0) AS pct_of_department_spend
FROM r WHERE rank <= 5
