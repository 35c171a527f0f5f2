-- needs: classified
SELECT file_id, line_no, department, entity, expense_area, transaction_number, date, amount,
       expense_type, supplier, description, postcode, source_file, month, category FROM classified
