-- uses: parsed_lines
SELECT *, if(amount > 0, 'income', 'expense') AS transaction_type
FROM parsed_lines
WHERE reason IS NULL AND year(date) IN (2024, 2025)
