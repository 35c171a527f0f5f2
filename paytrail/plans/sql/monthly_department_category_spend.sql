-- needs: classified
WITH a AS (SELECT department, month, category, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS spend
           FROM classified GROUP BY ALL)
SELECT department, month, category, transactions, spend,
       CAST(spend AS DOUBLE) / nullif(CAST(sum(spend) OVER (PARTITION BY department, month) AS DOUBLE), 0) * 100 AS pct_of_department_month
FROM a
