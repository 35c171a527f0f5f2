-- needs: classified
SELECT CAST(count(*) FILTER (WHERE category = 'Uncategorised') AS BIGINT) AS uncategorised_transactions,
       coalesce(CAST(count(*) FILTER (WHERE category = 'Uncategorised') AS DOUBLE) / nullif(count(*), 0) * 100, 0.0) AS uncategorised_pct
FROM classified
