-- needs: ledger
SELECT * FROM (
  SELECT department, supplier, amount,
         lag(file_id) OVER w AS first_file_id, lag(line_no) OVER w AS first_line_no,
         file_id AS second_file_id, line_no AS second_line_no,
         CAST(date_diff('day', lag(date) OVER w, date) AS INTEGER) AS gap_days
  FROM ledger
  WINDOW w AS (PARTITION BY department, supplier, amount ORDER BY date, file_id, line_no)
) WHERE gap_days <= 7
