-- Classification in DuckDB, written as joins: exact mapping by equality, keyword
-- tiers by joining every keyword whose lower-cased text occurs in the
-- lower-cased description or expense type and keeping the smallest priority.
kw AS (
  SELECT DISTINCT priority, category, lower(keyword) AS keyword
  FROM keyword_rules WHERE keyword IS NOT NULL AND keyword <> ''
),
exact_map AS (
  SELECT department, expense_type, min(category) AS category
  FROM expense_type_rules GROUP BY department, expense_type
),
desc_hit AS (
  SELECT l.file_id, l.line_no, arg_min(k.category, (k.priority, k.category)) AS category
  FROM ledger l JOIN kw k ON l.description <> '' AND contains(lower(l.description), k.keyword)
  GROUP BY l.file_id, l.line_no
),
type_hit AS (
  SELECT l.file_id, l.line_no, arg_min(k.category, (k.priority, k.category)) AS category
  FROM ledger l JOIN kw k ON l.expense_type <> '' AND contains(lower(l.expense_type), k.keyword)
  GROUP BY l.file_id, l.line_no
),
classified AS (
  SELECT l.*,
         coalesce(e.category, d.category, t.category, 'Uncategorised') AS category,
         CAST(CASE WHEN e.category IS NOT NULL THEN 0 WHEN d.category IS NOT NULL THEN 1
                   WHEN t.category IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS tier
  FROM ledger l
  LEFT JOIN exact_map e ON l.department = e.department AND l.expense_type = e.expense_type
  LEFT JOIN desc_hit d ON l.file_id = d.file_id AND l.line_no = d.line_no
  LEFT JOIN type_hit t ON l.file_id = t.file_id AND l.line_no = t.line_no
)
