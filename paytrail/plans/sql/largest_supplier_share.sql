-- needs: ledger
SELECT supplier, coalesce(CAST(spend AS DOUBLE) / nullif(CAST((SELECT sum(amount) FROM ledger) AS DOUBLE), 0) * 100, 0.0) AS pct_of_total_spend
FROM (SELECT supplier, sum(amount) AS spend FROM ledger GROUP BY supplier ORDER BY spend DESC, supplier LIMIT 1)
