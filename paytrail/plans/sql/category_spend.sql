-- needs: classified
SELECT category, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend,
       coalesce(CAST(sum(amount) AS DOUBLE) / nullif(CAST((SELECT sum(amount) FROM classified) AS DOUBLE), 0) * 100, 0.0) AS pct_of_spend
FROM classified GROUP BY category ORDER BY total_spend DESC, category
