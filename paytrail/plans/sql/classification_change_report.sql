-- needs: classified
SELECT c.department, c.category AS with_map,
       coalesce(d.category, t.category, 'Uncategorised') AS without_map,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(c.amount) AS DECIMAL(28,2)) AS spend
FROM classified c
LEFT JOIN desc_hit d ON c.file_id = d.file_id AND c.line_no = d.line_no
LEFT JOIN type_hit t ON c.file_id = t.file_id AND c.line_no = t.line_no
WHERE c.category <> coalesce(d.category, t.category, 'Uncategorised')
GROUP BY ALL
