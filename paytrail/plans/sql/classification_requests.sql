-- needs: classified
SELECT supplier, expense_type, description, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
       'Which spending category fits this payment of a government department? Answer with exactly one of these names and nothing else: IT, Consultancy, Construction, Operations, Legal, HR/Staffing, Grants, Administrative.'
         || chr(10) || chr(10) || 'Supplier: ' || supplier || chr(10) || 'Expense type: ' || expense_type
         || chr(10) || 'Description: ' || description AS request
FROM classified WHERE category = 'Uncategorised' AND supplier || expense_type || description <> ''
GROUP BY supplier, expense_type, description
