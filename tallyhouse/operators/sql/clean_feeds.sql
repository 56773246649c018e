-- uses: clean_lines
SELECT DISTINCT household_id, date, amount, description, transaction_type, source FROM clean_lines
