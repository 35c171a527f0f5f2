-- needs: ledger
WITH signed AS (
  SELECT *, abs(amount) AS value, amount < 0 AS refund FROM ledger
  WHERE amount < 0 OR (amount > 0 AND supplier <> '')),
counted AS (
  SELECT *, sum(CASE WHEN refund THEN -1 ELSE 1 END) OVER w AS balance FROM signed
  WINDOW w AS (PARTITION BY department, supplier, value ORDER BY date, refund, file_id, line_no ROWS UNBOUNDED PRECEDING)),
lows AS (
  SELECT *, least(0, min(balance) OVER w) AS low,
         least(0, coalesce(min(balance) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS low_before
  FROM counted
  WINDOW w AS (PARTITION BY department, supplier, value ORDER BY date, refund, file_id, line_no)),
levels AS (
  SELECT *, CASE WHEN balance < low_before THEN NULL ELSE balance - low + CAST(refund AS INTEGER) END AS level FROM lows),
matched AS (
  SELECT *, lag(file_id) OVER w AS payment_file_id, lag(line_no) OVER w AS payment_line_no, lag(date) OVER w AS paid
  FROM levels WHERE level IS NOT NULL
  WINDOW w AS (PARTITION BY department, supplier, value, level ORDER BY date, refund, file_id, line_no))
SELECT file_id, line_no, department, supplier, amount, payment_file_id, payment_line_no,
       CAST(date_diff('day', paid, date) AS INTEGER) AS days
FROM matched WHERE refund
UNION ALL
SELECT file_id, line_no, department, supplier, amount, NULL, NULL, NULL FROM levels WHERE level IS NULL
