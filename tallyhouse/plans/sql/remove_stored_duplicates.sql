WITH copies AS (
    SELECT id AS transaction_id, min(id) OVER same AS id, count(*) OVER same - 1 AS removed_count
    FROM ledger
    WINDOW same AS (PARTITION BY household_id, date, amount, description)
), originals AS (
    SELECT id, removed_count, count(DISTINCT review_id) AS review_count
    FROM copies LEFT JOIN category_reviews USING (transaction_id)
    GROUP BY ALL
)
SELECT ledger.*, removed_count, removed_count * amount AS removed_amount, review_count
FROM ledger JOIN originals USING (id)
