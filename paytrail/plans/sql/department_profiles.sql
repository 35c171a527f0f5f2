-- needs: classified
SELECT department, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
       CAST(sum(amount) AS DOUBLE) / count(*) AS average_value,
       CAST(count(DISTINCT supplier) AS BIGINT) AS unique_suppliers, min(date) AS start_date, max(date) AS end_date,
       CAST((year(max(date)) - year(min(date))) * 12 + month(max(date)) - month(min(date)) + 1 AS INTEGER) AS months_covered,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_transactions,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_value_transactions,
       CAST(count(*) FILTER (WHERE category = 'Uncategorised') AS BIGINT) AS uncategorised_transactions
FROM classified GROUP BY department
