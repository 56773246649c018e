SELECT household_id, category, count(*) AS transaction_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount,
       first(amount ORDER BY abs(amount), amount) AS min_amount,
       first(amount ORDER BY abs(amount) DESC, amount) AS max_amount
FROM ledger
WHERE category <> 'Transfer'
GROUP BY ALL
