SELECT household_id, category, count(*) AS transaction_count, sum(amount) AS total_amount,
       row_number() OVER (
           PARTITION BY household_id ORDER BY transaction_count DESC, category NULLS FIRST
       )::INT AS count_rank,
       row_number() OVER (
           PARTITION BY household_id ORDER BY total_amount, category NULLS FIRST
       )::INT AS amount_rank
FROM ledger
GROUP BY household_id, category
