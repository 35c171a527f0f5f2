-- needs: classified
SELECT l.file_id, l.line_no,
       coalesce(d.category, t.category, 'Uncategorised') AS category,
       CAST(CASE WHEN d.category IS NOT NULL THEN 1 WHEN t.category IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS tier
FROM ledger l
LEFT JOIN desc_hit d ON l.file_id = d.file_id AND l.line_no = d.line_no
LEFT JOIN type_hit t ON l.file_id = t.file_id AND l.line_no = t.line_no
