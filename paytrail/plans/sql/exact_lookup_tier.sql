-- needs: classified
SELECT l.file_id, l.line_no, l.department, l.expense_type, e.category
FROM ledger l JOIN exact_map e ON l.department = e.department AND l.expense_type = e.expense_type
