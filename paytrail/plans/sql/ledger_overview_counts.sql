-- needs: ledger
SELECT CAST(count(*) AS BIGINT) AS total_rows, strftime(min(date), '%Y-%m-%d') AS first_date,
       strftime(max(date), '%Y-%m-%d') AS last_date,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
       coalesce(CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) / nullif(count(*), 0) * 100, 0.0) AS negative_pct,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amounts,
       coalesce(CAST(count(*) FILTER (WHERE amount = 0) AS DOUBLE) / nullif(count(*), 0) * 100, 0.0) AS zero_pct
FROM ledger
