-- needs: ledger
WITH cats AS (SELECT unnest(['IT', 'Consultancy', 'Construction', 'Operations', 'Legal', 'HR/Staffing', 'Grants', 'Administrative']) AS c)
SELECT 'unknown_keyword_category' AS violation, category AS subject FROM (SELECT DISTINCT category FROM keyword_rules) WHERE category NOT IN (SELECT c FROM cats)
UNION ALL SELECT 'category_without_keywords', c FROM cats WHERE c NOT IN (SELECT category FROM keyword_rules)
UNION ALL SELECT 'unknown_mapped_category', category FROM (SELECT DISTINCT category FROM expense_type_rules) WHERE category NOT IN (SELECT c FROM cats)
UNION ALL SELECT 'missing_limit', department FROM (SELECT DISTINCT department FROM ledger) WHERE department NOT IN (SELECT department FROM payment_limits)
