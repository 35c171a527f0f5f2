-- needs: classified
SELECT category, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM classified) * 100 AS pct
FROM classified GROUP BY category ORDER BY rows DESC, category
