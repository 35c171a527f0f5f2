-- needs: ledger
WITH named AS (
  SELECT r.file_id, r.department, f.path,
         CAST(try_strptime('01 ' || regexp_extract(r.file_name, '\b([A-Z][a-z]{2}) ([0-9]{4})\b', 0), '%d %b %Y') AS DATE) AS month
  FROM routed r JOIN spend_files f ON f.file_id = r.file_id
  WHERE r.department IN ('HMRC', 'Home Office', 'DfT')),
reported AS (SELECT * FROM named WHERE month IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM reported),
departments AS (SELECT unnest(['HMRC', 'Home Office', 'DfT']) AS department)
SELECT d.department, strftime(m.month, '%Y-%m') AS month, count(r.file_id) AS files,
       count(l.file_id) AS usable_files,
       CAST(coalesce(sum((SELECT count(*) FROM ledger g WHERE g.file_id = l.file_id)), 0) AS BIGINT) AS transactions,
       min((SELECT min(published_at) FROM spend_files s WHERE s.path = r.path)) AS first_published
FROM departments d CROSS JOIN months m
LEFT JOIN reported r ON r.department = d.department AND r.month = m.month
LEFT JOIN loaded l ON l.file_id = r.file_id
GROUP BY d.department, m.month
