-- needs: ledger
WITH dept_m AS (
  SELECT 'department' AS level, department, CAST(NULL AS VARCHAR) AS supplier, month,
         CAST(sum(amount) AS DECIMAL(28,2)) AS spend, CAST(count(*) AS BIGINT) AS transactions,
         1000000 AS min_change
  FROM ledger GROUP BY department, month),
sup_m AS (
  SELECT 'supplier' AS level, department, supplier, month,
         CAST(sum(amount) AS DECIMAL(28,2)) AS spend, CAST(count(*) AS BIGINT) AS transactions,
         250000 AS min_change
  FROM ledger GROUP BY department, supplier, month),
monthly AS (SELECT * FROM dept_m UNION ALL SELECT * FROM sup_m),
w AS (
  SELECT *,
    lag(month) OVER k AS previous_month,
    lag(spend) OVER k AS previous_spend,
    avg(CAST(spend AS DOUBLE)) OVER (k ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS baseline_mean,
    stddev_samp(CAST(spend AS DOUBLE)) OVER (k ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS sd,
    count(*) OVER (k ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS history
  FROM monthly
  WINDOW k AS (PARTITION BY level, department, supplier ORDER BY month)),
m AS (
  SELECT *,
    CAST(spend AS DOUBLE) - CAST(previous_spend AS DOUBLE) AS change,
    (CAST(spend AS DOUBLE) - CAST(previous_spend AS DOUBLE)) / nullif(abs(CAST(previous_spend AS DOUBLE)), 0) * 100 AS change_pct,
    (CAST(spend AS DOUBLE) - baseline_mean) / nullif(sd, 0) AS z_score
  FROM w),
f AS (
  SELECT *,
    coalesce(abs(change_pct) >= 50 AND abs(change) >= min_change, false) AS big_jump,
    coalesce(history >= 3 AND abs(z_score) >= 3 AND abs(change) >= min_change, false) AS outlier
  FROM m)
SELECT level, department, supplier, month,
       CASE WHEN big_jump AND change > 0 THEN 'sharp_increase' WHEN big_jump THEN 'sharp_decrease'
            ELSE 'unusual_month' END AS trend,
       CASE WHEN coalesce(abs(z_score) >= 6, false) OR coalesce(abs(change_pct) >= 200, false)
            THEN 'high' ELSE 'medium' END AS severity,
       transactions, spend, previous_month, previous_spend, change_pct, baseline_mean, z_score
FROM f WHERE big_jump OR outlier
