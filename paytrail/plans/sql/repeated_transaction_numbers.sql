-- needs: ledger
SELECT transaction_number, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT department) AS BIGINT) AS departments, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM ledger GROUP BY transaction_number HAVING count(*) > 1
