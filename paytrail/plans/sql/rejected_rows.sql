-- needs: ledger
SELECT file_id, line_no, department,
       CASE WHEN date IS NULL AND amount IS NULL THEN 'date_and_amount'
            WHEN date IS NULL THEN 'date' ELSE 'amount' END AS reason,
       raw_date, raw_amount
FROM parsed WHERE date IS NULL OR amount IS NULL
