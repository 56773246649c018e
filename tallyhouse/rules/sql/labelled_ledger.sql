-- The ledger with the label and id of each row's latest review.
SELECT ledger.*, latest.category AS label, latest.review_id
FROM ledger LEFT JOIN (
    FROM category_reviews
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
) AS latest ON transaction_id = id
