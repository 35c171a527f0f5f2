-- needs: ledger
WITH r AS (SELECT transaction_number, count(*) AS n FROM ledger GROUP BY ALL HAVING count(*) > 1)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amounts,
       min(date) AS min_date, max(date) AS max_date,
       CAST(count(DISTINCT supplier) AS BIGINT) AS unique_suppliers,
       (SELECT CAST(count(*) AS BIGINT) FROM r) AS repeated_ids,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM r) AS repeated_occurrences,
       CAST(count(*) FILTER (WHERE description = '') AS BIGINT) AS description_empty,
       CAST(count(*) FILTER (WHERE length(description) < 10) AS BIGINT) AS description_short,
       CAST(count(*) - count(*) FILTER (WHERE description = '') - count(*) FILTER (WHERE length(description) < 10) AS BIGINT) AS description_useful,
       CAST(count(*) FILTER (WHERE length(description) >= 10) AS BIGINT) AS description_useful_corrected
FROM ledger
