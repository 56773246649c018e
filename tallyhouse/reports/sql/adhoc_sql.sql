SELECT household_id, category, description, count(*) AS transaction_count,
       sum(amount) AS total_amount, min(date) AS first_date, max(date) AS last_date
FROM ledger
WHERE strftime(date, '%Y-%m') = '2025-01'
  AND transaction_type = 'expense' AND category <> 'Transfer'
GROUP BY ALL
