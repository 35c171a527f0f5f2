-- needs: ledger
WITH c AS (
  SELECT department, list_sort(list(amount))[CAST(floor((count(*) - 1) * 0.95 + 0.5) AS BIGINT) + 1] AS recal
  FROM ledger GROUP BY department)
SELECT p.department, p.high_payment_limit AS current_limit, c.recal AS recalibrated_limit,
       (CAST(c.recal AS DOUBLE) - CAST(p.high_payment_limit AS DOUBLE)) / nullif(CAST(p.high_payment_limit AS DOUBLE), 0) * 100 AS change_pct,
       CAST((SELECT count(*) FROM ledger l WHERE l.department = p.department AND l.amount > p.high_payment_limit) AS BIGINT) AS flagged_now,
       CAST((SELECT count(*) FROM ledger l WHERE l.department = p.department AND l.amount > c.recal) AS BIGINT) AS flagged_recalibrated
FROM payment_limits p JOIN c ON p.department = c.department
