-- needs: classified
WITH sup_hit AS (
  SELECT l.file_id, l.line_no, arg_min(k.category, (k.priority, k.category)) AS category
  FROM ledger l JOIN kw k ON l.supplier <> '' AND contains(lower(l.supplier), k.keyword)
  GROUP BY l.file_id, l.line_no),
texts AS (
  SELECT l.file_id, l.line_no, l.department, l.supplier,
         coalesce(d.category, t.category) AS text_category
  FROM ledger l
  LEFT JOIN desc_hit d ON d.file_id = l.file_id AND d.line_no = l.line_no
  LEFT JOIN type_hit t ON t.file_id = l.file_id AND t.line_no = l.line_no),
per_category AS (
  SELECT department, supplier, text_category, count(*) AS n
  FROM texts WHERE text_category IS NOT NULL GROUP BY ALL),
hist AS (
  SELECT department, supplier, arg_max(text_category, (n, text_category)) AS history_category,
         CAST(max(n) AS DOUBLE) / sum(n) AS history_share
  FROM per_category GROUP BY department, supplier
  HAVING CAST(max(n) AS DOUBLE) / sum(n) >= 0.6)
SELECT x.file_id, x.line_no, x.department, x.supplier,
       coalesce(s.category, h.history_category) AS category,
       CASE WHEN s.category IS NOT NULL THEN 'supplier_name' ELSE 'supplier_history' END AS method,
       CASE WHEN s.category IS NULL THEN h.history_share END AS history_share
FROM texts x
LEFT JOIN sup_hit s ON s.file_id = x.file_id AND s.line_no = x.line_no
LEFT JOIN hist h ON h.department = x.department AND h.supplier = x.supplier
WHERE x.text_category IS NULL AND coalesce(s.category, h.history_category) IS NOT NULL
