-- needs: none
WITH kw AS (SELECT DISTINCT priority, category, lower(keyword) AS keyword FROM keyword_rules WHERE keyword IS NOT NULL AND keyword <> ''),
own AS (SELECT category, keyword, min(priority) AS p FROM kw GROUP BY ALL),
cat_first AS (SELECT category, min(priority) AS p FROM keyword_rules GROUP BY ALL),
win AS (SELECT o.category, o.keyword, o.p, arg_min(k.category, (k.priority, k.category)) AS winning_category
        FROM own o JOIN kw k ON contains(o.keyword, k.keyword) GROUP BY ALL)
SELECT w.category, w.keyword, w.winning_category FROM win w JOIN cat_first c ON c.category = w.winning_category
WHERE w.winning_category <> w.category AND c.p < w.p
