-- needs: ledger
SELECT department, CAST(count(DISTINCT supplier) AS BIGINT) AS suppliers FROM ledger GROUP BY department
UNION ALL SELECT NULL, CAST(count(DISTINCT supplier) AS BIGINT) FROM ledger
