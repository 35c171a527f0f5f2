-- needs: ledger
SELECT l.department, l.month, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE l.amount > p.high_payment_limit) AS BIGINT) AS high_payments,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.amount > p.high_payment_limit), 0) AS DECIMAL(28,2)) AS high_spend,
       CAST(count(*) FILTER (WHERE l.amount > p.high_payment_limit) AS DOUBLE) / count(*) AS high_rate
FROM ledger l LEFT JOIN payment_limits p ON l.department = p.department
GROUP BY l.department, l.month
