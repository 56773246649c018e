SELECT household_id, strftime(date, '%Y-%m') AS month,
       count(*) AS row_count, sum(amount) AS total_amount, min(id) AS min_id, max(id) AS max_id,
       count(*) - count(description) AS null_descriptions,
       count(*) - count(category) AS null_categories,
       sum(length(concat(description, category)))::BIGINT AS text_length
FROM ledger
GROUP BY ALL
