-- needs: ledger
SELECT department, month, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM ledger GROUP BY department, month
