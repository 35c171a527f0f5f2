-- The payment ledger in DuckDB: current deliveries of loadable files, each
-- feed's lines cleaned and typed, lines without a date or amount dropped.
-- Used as the common table expression of the other checks.
current_files AS (
  SELECT path, arg_max(file_id, (published_at, file_id)) AS file_id
  FROM spend_files GROUP BY path
),
routed AS (
  SELECT f.file_id, f.file_name, f.header,
         regexp_extract(f.path, '([^/]*)/[^/]*$', 1) AS department
  FROM spend_files f JOIN current_files c ON f.file_id = c.file_id
),
loaded AS (
  SELECT file_id, file_name, department FROM routed
  WHERE (department = 'HMRC' AND list_has_all(header, ['Department family', 'Entity', 'Date',
           'Expense type', 'Expense area', 'Supplier', 'Transaction number', 'Amount',
           'Description', 'Supplier Postcode']))
     OR (department = 'Home Office' AND list_has_all(header, ['Department', 'Entity', 'Date',
           'Expense Type', 'Expense Area', 'Supplier', 'Transaction Number', 'Amount']))
     OR (department = 'DfT' AND list_has_all(header, ['Department Family', 'Entity', 'Date',
           'Expense Type', 'Expense Area', 'Supplier', 'Transaction No', ' £ ', 'Item Text',
           'Postal Code']))
),
raw_lines AS (
  SELECT l.file_id, l.line_no, 'HMRC' AS department, l.entity, l.expense_area,
         l.transaction_number, l.date AS raw_date, l.amount AS raw_amount, l.expense_type,
         l.supplier, l.description, l.supplier_postcode AS postcode, f.file_name
  FROM hmrc_lines l JOIN loaded f ON l.file_id = f.file_id AND f.department = 'HMRC'
  UNION ALL
  SELECT l.file_id, l.line_no, 'Home Office', l.entity, l.expense_area,
         l.transaction_number, l.date, l.amount, l.expense_type,
         l.supplier, NULL, NULL, f.file_name
  FROM home_office_lines l JOIN loaded f ON l.file_id = f.file_id AND f.department = 'Home Office'
  UNION ALL
  SELECT l.file_id, l.line_no, 'DfT', l.entity, l.expense_area,
         l.transaction_no, l.date, l.amount_gbp, l.expense_type,
         l.supplier, l.item_text, l.postal_code, f.file_name
  FROM dft_lines l JOIN loaded f ON l.file_id = f.file_id AND f.department = 'DfT'
),
stripped AS (
  SELECT *,
    trim(coalesce(expense_type, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS et_s,
    trim(coalesce(description, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS de_s,
    trim(coalesce(supplier, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS su_s,
    replace(replace(replace(raw_amount, '£', ''), ',', ''), '"', '') AS amount_bare
  FROM raw_lines
),
parsed AS (
  SELECT file_id, line_no, department,
    coalesce(CAST(entity AS VARCHAR), '') AS entity,
    coalesce(CAST(expense_area AS VARCHAR), '') AS expense_area,
    coalesce(CAST(transaction_number AS VARCHAR), '') AS transaction_number,
    CASE WHEN regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(raw_date, '%d/%m/%Y') AS DATE) END AS date,
    CASE WHEN regexp_full_match(amount_bare, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *')
         THEN TRY_CAST(trim(amount_bare) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN instr(et_s, '#') > 0 THEN substr(et_s, 1, instr(et_s, '#') - 1) || substr(et_s, instr(et_s, '#') + 1) ELSE et_s END AS expense_type,
    upper(su_s) AS supplier,
    CASE WHEN department = 'Home Office' THEN
           CASE WHEN instr(et_s, '#') > 0 THEN substr(et_s, 1, instr(et_s, '#') - 1) || substr(et_s, instr(et_s, '#') + 1) ELSE et_s END
         WHEN instr(de_s, '#') > 0 THEN substr(de_s, 1, instr(de_s, '#') - 1) || substr(de_s, instr(de_s, '#') + 1)
         ELSE de_s END AS description,
    coalesce(postcode, '') AS postcode,
    file_name AS source_file,
    raw_date, raw_amount
  FROM stripped
),
ledger AS (
  SELECT file_id, line_no, department, entity, expense_area, transaction_number, date, amount,
         expense_type, supplier, description, postcode, source_file,
         strftime(date, '%Y-%m') AS month
  FROM parsed WHERE date IS NOT NULL AND amount IS NOT NULL
)
