-- needs: classified
SELECT t.tier, coalesce(c.rows, 0) AS rows,
       coalesce(CAST(coalesce(c.rows, 0) AS DOUBLE) / nullif(n.n, 0) * 100, 0.0) AS pct,
       CAST(sum(coalesce(c.rows, 0)) OVER (ORDER BY t.tier) AS BIGINT) AS cumulative_rows,
       coalesce(CAST(sum(coalesce(c.rows, 0)) OVER (ORDER BY t.tier) AS DOUBLE) / nullif(n.n, 0) * 100, 0.0) AS cumulative_pct
FROM (SELECT CAST(range AS INTEGER) AS tier FROM range(4)) t
LEFT JOIN (SELECT tier, CAST(count(*) AS BIGINT) AS rows FROM classified GROUP BY tier) c ON t.tier = c.tier
CROSS JOIN (SELECT count(*) AS n FROM classified) n
ORDER BY t.tier
