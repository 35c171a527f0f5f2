-- needs: ledger
WITH per_file AS (
  SELECT 'HMRC' AS feed, file_id,
         count(*) FILTER (WHERE contains(coalesce(department_family,'') || coalesce(entity,'') || coalesce(date,'') || coalesce(expense_type,'') || coalesce(expense_area,'') || coalesce(supplier,'') || coalesce(transaction_number,'') || coalesce(amount,'') || coalesce(description,'') || coalesce(supplier_postcode,''), chr(65533))) AS damaged,
         count(*) FILTER (WHERE contains(coalesce(amount, ''), chr(65533))) AS lost
  FROM hmrc_lines GROUP BY file_id
  UNION ALL
  SELECT 'Home Office', file_id,
         count(*) FILTER (WHERE contains(coalesce(department,'') || coalesce(entity,'') || coalesce(date,'') || coalesce(expense_type,'') || coalesce(expense_area,'') || coalesce(supplier,'') || coalesce(transaction_number,'') || coalesce(amount,''), chr(65533))),
         count(*) FILTER (WHERE contains(coalesce(amount, ''), chr(65533)))
  FROM home_office_lines GROUP BY file_id
  UNION ALL
  SELECT 'DfT', file_id,
         count(*) FILTER (WHERE contains(coalesce(department_family,'') || coalesce(entity,'') || coalesce(date,'') || coalesce(expense_type,'') || coalesce(expense_area,'') || coalesce(supplier,'') || coalesce(transaction_no,'') || coalesce(amount_gbp,'') || coalesce(item_text,'') || coalesce(postal_code,''), chr(65533))),
         count(*) FILTER (WHERE contains(coalesce(amount_gbp, ''), chr(65533)))
  FROM dft_lines GROUP BY file_id)
SELECT r.file_id, f.path, f.encoding,
       len(list_filter(f.header, lambda h: contains(h, chr(65533)))) > 0 AS header_damaged,
       CAST(coalesce(p.damaged, 0) AS BIGINT) AS damaged_lines,
       CAST(coalesce(p.lost, 0) AS BIGINT) AS amount_lost
FROM routed r JOIN spend_files f ON f.file_id = r.file_id
LEFT JOIN per_file p ON p.file_id = r.file_id AND p.feed = r.department
WHERE r.department IN ('HMRC', 'Home Office', 'DfT')
