-- needs: ledger
SELECT department,
       list_sort(list(amount))[CAST(floor((count(*) - 1) * 0.95 + 0.5) AS BIGINT) + 1] AS "limit",
       CAST(count(*) AS BIGINT) AS sample_rows, min(date) AS first_date, max(date) AS last_date
FROM ledger GROUP BY department
