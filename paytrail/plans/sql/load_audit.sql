-- needs: ledger
WITH counts AS (
  SELECT 'HMRC' AS feed, file_id, count(*) AS n FROM hmrc_lines GROUP BY file_id
  UNION ALL SELECT 'Home Office', file_id, count(*) FROM home_office_lines GROUP BY file_id
  UNION ALL SELECT 'DfT', file_id, count(*) FROM dft_lines GROUP BY file_id),
kept AS (SELECT file_id, count(*) AS k FROM ledger GROUP BY file_id),
status AS (
  SELECT f.file_id, f.path, regexp_extract(f.path, '([^/]*)/[^/]*$', 1) AS folder,
         CASE WHEN c.file_id IS NULL THEN 'superseded'
              WHEN regexp_extract(f.path, '([^/]*)/[^/]*$', 1) NOT IN ('HMRC', 'Home Office', 'DfT') THEN 'unknown_folder'
              WHEN l.file_id IS NULL THEN 'missing_headers'
              ELSE 'loaded' END AS status,
         list_filter(CASE regexp_extract(f.path, '([^/]*)/[^/]*$', 1)
            WHEN 'HMRC' THEN ['Department family', 'Entity', 'Date', 'Expense type', 'Expense area', 'Supplier', 'Transaction number', 'Amount', 'Description', 'Supplier Postcode']
            WHEN 'Home Office' THEN ['Department', 'Entity', 'Date', 'Expense Type', 'Expense Area', 'Supplier', 'Transaction Number', 'Amount']
            WHEN 'DfT' THEN ['Department Family', 'Entity', 'Date', 'Expense Type', 'Expense Area', 'Supplier', 'Transaction No', ' £ ', 'Item Text', 'Postal Code']
            ELSE CAST([] AS VARCHAR[]) END, lambda h: NOT list_contains(f.header, h)) AS absent
  FROM spend_files f
  LEFT JOIN current_files c ON c.file_id = f.file_id
  LEFT JOIN loaded l ON l.file_id = f.file_id)
SELECT s.file_id, s.path, s.status,
       CASE WHEN s.status = 'missing_headers' THEN s.absent ELSE CAST([] AS VARCHAR[]) END AS missing_headers,
       CAST(coalesce((SELECT n FROM counts c WHERE c.file_id = s.file_id AND c.feed = s.folder),
                     (SELECT sum(n) FROM counts c WHERE c.file_id = s.file_id), 0) AS BIGINT) AS lines,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(k.k, 0) ELSE 0 END AS BIGINT) AS kept,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce((SELECT n FROM counts c WHERE c.file_id = s.file_id AND c.feed = s.folder), 0) - coalesce(k.k, 0) ELSE 0 END AS BIGINT) AS dropped
FROM status s LEFT JOIN kept k ON k.file_id = s.file_id
