-- needs: ledger
WITH worded AS (
  SELECT *, regexp_replace(replace(supplier, '&', ' AND '), '[^\p{L}\p{N}]+', '  ', 'g') AS words FROM ledger),
named AS (
  SELECT *, trim(regexp_replace(replace(' ' || words || ' ', ' LTD ', ' LIMITED '), ' +', ' ', 'g')) AS company FROM worded)
SELECT company, list_sort(list(DISTINCT supplier)) AS suppliers, list_sort(list(DISTINCT department)) AS departments,
       min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM named WHERE company <> '' GROUP BY company
