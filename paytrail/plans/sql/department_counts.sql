-- needs: ledger
SELECT department, CAST(count(*) AS BIGINT) AS rows FROM ledger
GROUP BY department ORDER BY rows DESC, department
