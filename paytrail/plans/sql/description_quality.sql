-- needs: ledger
SELECT CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS "null",
       CAST(count(*) FILTER (WHERE description = '') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE length(description) < 10) AS BIGINT) AS too_short,
       CAST(count(*) - count(*) FILTER (WHERE description IS NULL) - count(*) FILTER (WHERE description = '') - count(*) FILTER (WHERE length(description) < 10) AS BIGINT) AS useful,
       coalesce(CAST(count(*) - count(*) FILTER (WHERE description IS NULL) - count(*) FILTER (WHERE description = '') - count(*) FILTER (WHERE length(description) < 10) AS DOUBLE) / nullif(count(*), 0) * 100, 0.0) AS useful_pct,
       CAST(count(*) FILTER (WHERE length(description) >= 10) AS BIGINT) AS useful_corrected
FROM ledger
