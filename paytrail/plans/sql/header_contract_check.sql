-- needs: ledger
SELECT file_id, path, department, missing_header FROM (
  SELECT r.file_id, f.path, r.department, unnest(list_filter(
      CASE r.department
        WHEN 'HMRC' THEN ['Department family', 'Entity', 'Date', 'Expense type', 'Expense area', 'Supplier', 'Transaction number', 'Amount', 'Description', 'Supplier Postcode']
        WHEN 'Home Office' THEN ['Department', 'Entity', 'Date', 'Expense Type', 'Expense Area', 'Supplier', 'Transaction Number', 'Amount']
        ELSE ['Department Family', 'Entity', 'Date', 'Expense Type', 'Expense Area', 'Supplier', 'Transaction No', ' £ ', 'Item Text', 'Postal Code'] END,
      lambda h: NOT list_contains(r.header, h))) AS missing_header
  FROM routed r JOIN spend_files f ON f.file_id = r.file_id
  WHERE r.department IN ('HMRC', 'Home Office', 'DfT'))
