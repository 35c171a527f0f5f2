-- needs: ledger
SELECT department, upper(su_s) AS supplier,
       CAST(count(DISTINCT supplier) + max(CASE WHEN supplier IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS raw_values,
       list_sort(list(DISTINCT supplier) FILTER (WHERE supplier IS NOT NULL)) AS variants,
       CAST(count(*) AS BIGINT) AS lines
FROM stripped
WHERE regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(raw_date, '%d/%m/%Y') IS NOT NULL
  AND regexp_full_match(amount_bare, ' *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *') AND TRY_CAST(trim(amount_bare) AS DECIMAL(18,2)) IS NOT NULL
GROUP BY department, upper(su_s)
HAVING count(DISTINCT supplier) + max(CASE WHEN supplier IS NULL THEN 1 ELSE 0 END) >= 2
