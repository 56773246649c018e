-- uses: spend_rows
SELECT household_id, category, description AS merchant,
       count(*) AS transaction_count, sum(amount) AS total_amount,
       row_number() OVER (
           PARTITION BY household_id, category ORDER BY total_amount, merchant NULLS FIRST
       )::INT AS merchant_rank
FROM spend_rows
WHERE category <> 'Uncategorized'
GROUP BY household_id, category, description
QUALIFY merchant_rank <= 5
