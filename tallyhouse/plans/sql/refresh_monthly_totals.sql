-- uses: merge_new_statements, labelled_ledger
WITH states AS (
    SELECT household_id, date, amount, category, false AS refreshed FROM ledger
    UNION ALL
    SELECT household_id, date, amount, coalesce(label, category), true FROM labelled_ledger
    UNION ALL
    SELECT household_id, date, amount, category, true
    FROM merge_new_statements
    WHERE action = 'inserted'
)
SELECT household_id, strftime(date, '%Y-%m') AS month, category,
       count(*) FILTER (refreshed) AS transaction_count,
       sum(amount) FILTER (refreshed) AS total_amount,
       sum(if(refreshed, 1, -1))::BIGINT AS count_change,
       sum(if(refreshed, amount, -amount)) AS amount_change
FROM states
GROUP BY ALL
HAVING transaction_count > 0
