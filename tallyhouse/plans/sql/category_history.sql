WITH events AS (
    SELECT id, household_id, category, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS review_id
    FROM ledger
    UNION ALL
    SELECT id, household_id, coalesce(review.category, ledger.category), reviewed_at, review_id
    FROM category_reviews AS review JOIN ledger ON id = transaction_id
    QUALIFY row_number() OVER (PARTITION BY id, reviewed_at ORDER BY review_id DESC) = 1
), changes AS (
    FROM events
    QUALIFY valid_from IS NULL OR category IS DISTINCT FROM
        lag(category) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, (row_number() OVER in_time)::INT AS version, household_id, category, valid_from,
       lead(valid_from) OVER in_time AS valid_to, review_id
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
