-- needs: classified
SELECT d.file_id, d.line_no, d.category, min(k.keyword) AS matched_keyword
FROM desc_hit d
JOIN ledger l ON l.file_id = d.file_id AND l.line_no = d.line_no
JOIN kw k ON k.category = d.category AND contains(lower(l.description), k.keyword)
GROUP BY d.file_id, d.line_no, d.category
