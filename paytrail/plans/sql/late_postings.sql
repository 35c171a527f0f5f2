-- needs: ledger
WITH stamped AS (
  SELECT department, date, amount,
         CAST(try_strptime('01 ' || regexp_extract(source_file, '\b([A-Z][a-z]{2}) ([0-9]{4})\b', 0), '%d %b %Y') AS DATE) AS file_month
  FROM ledger),
lagged AS (
  SELECT department, amount,
         CAST((year(file_month) - year(date)) * 12 + month(file_month) - month(date) AS INTEGER) AS lag_months
  FROM stamped)
SELECT department, lag_months, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM lagged WHERE lag_months > 0
GROUP BY department, lag_months ORDER BY department, lag_months
