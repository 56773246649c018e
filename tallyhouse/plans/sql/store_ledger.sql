-- uses: categorize_transactions
SELECT row_number() OVER (ORDER BY date, household_id, source, description NULLS FIRST, amount)
           AS id,
       *
FROM categorize_transactions
