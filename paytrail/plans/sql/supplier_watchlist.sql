-- needs: anomalies
WITH monthly AS (
  SELECT department, supplier, month, CAST(sum(amount) AS DOUBLE) AS spend
  FROM ledger GROUP BY department, supplier, month),
compared AS (
  SELECT *, lag(spend) OVER k AS previous,
    avg(spend) OVER (k ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS mean,
    stddev_samp(spend) OVER (k ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS sd,
    count(*) OVER (k ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS history
  FROM monthly WINDOW k AS (PARTITION BY department, supplier ORDER BY month)),
unusual AS (
  SELECT department, supplier, count(*) AS months FROM compared
  WHERE abs(spend - previous) >= 250000
    AND (coalesce(abs((spend - previous) / nullif(previous, 0)) >= 0.5, false)
         OR coalesce(history >= 3 AND abs((spend - mean) / nullif(sd, 0)) >= 3, false))
  GROUP BY department, supplier),
alerts AS (
  SELECT department, supplier, count(*) FILTER (anomaly_type = 'high_payment') AS high,
         count(*) FILTER (anomaly_type = 'duplicate_pattern') AS dup,
         count(*) FILTER (anomaly_type = 'supplier_concentration_spend') > 0 AS by_spend,
         count(*) FILTER (anomaly_type = 'supplier_concentration_txn') > 0 AS by_txn
  FROM anomalies GROUP BY department, supplier),
paired AS (
  SELECT department, supplier, sum(amount) AS over FROM ordered
  WHERE amount > 0 AND date_diff('day', prev_date, date) <= 7 GROUP BY department, supplier)
SELECT s.department, s.supplier, CAST(s.c AS BIGINT) AS transactions, CAST(s.s AS DECIMAL(28,2)) AS spend,
       coalesce(a.high, 0) AS high_payments, coalesce(a.dup, 0) AS duplicate_patterns,
       coalesce(a.by_spend, false) AS spend_concentration, coalesce(a.by_txn, false) AS txn_concentration,
       coalesce(u.months, 0) AS flagged_months, CAST(coalesce(p.over, 0) AS DECIMAL(28,2)) AS possible_overpayment
FROM sup s LEFT JOIN alerts a USING (department, supplier) LEFT JOIN unusual u USING (department, supplier)
LEFT JOIN paired p USING (department, supplier)
WHERE a.supplier IS NOT NULL OR u.supplier IS NOT NULL
