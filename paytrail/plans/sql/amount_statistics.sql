-- needs: ledger
WITH s AS (SELECT list_sort(list(amount)) AS v, count(*) AS n FROM ledger)
SELECT v[1] AS min,
       v[CAST(floor((n - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25,
       (CAST(v[CAST(floor((n - 1) / 2) AS BIGINT) + 1] AS DOUBLE) + CAST(v[CAST(ceil((n - 1) / 2) AS BIGINT) + 1] AS DOUBLE)) / 2 AS median,
       v[CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75,
       v[CAST(floor((n - 1) * 0.95 + 0.5) AS BIGINT) + 1] AS q95,
       v[n] AS max,
       (SELECT CAST(sum(amount) AS DECIMAL(28,2)) FROM ledger) AS total
FROM s
