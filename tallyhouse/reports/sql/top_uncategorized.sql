SELECT household_id,
       row_number() OVER (PARTITION BY household_id ORDER BY count(*) DESC, description)::INT
           AS position,
       description, count(*) AS transaction_count, sum(amount) AS total_amount
FROM ledger
WHERE category = 'Uncategorized' AND description IS NOT NULL
GROUP BY household_id, description
QUALIFY position <= 10
