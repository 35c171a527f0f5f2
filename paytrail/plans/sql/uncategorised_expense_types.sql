-- needs: classified
SELECT department, expense_type, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend,
       CAST(count(DISTINCT description) AS BIGINT) AS distinct_descriptions
FROM classified WHERE category = 'Uncategorised'
GROUP BY department, expense_type ORDER BY total_spend DESC, department, expense_type
