-- uses: combine_feeds
SELECT household_id, month,
       coalesce(fed.n, 0) AS feed_count, coalesce(held.n, 0) AS stored_count,
       coalesce(fed.total, 0) AS feed_total, coalesce(held.total, 0) AS stored_total,
       CASE WHEN stored_count = 0 THEN 'not_stored'
            WHEN feed_count = 0 THEN 'no_statement'
            WHEN feed_count <> stored_count THEN 'count_mismatch'
            WHEN feed_total <> stored_total THEN 'amount_mismatch'
            ELSE 'ok' END AS status
FROM (
    SELECT household_id, strftime(date, '%Y-%m') AS month, count(*) AS n, sum(amount) AS total
    FROM combine_feeds
    GROUP BY ALL
) AS fed FULL JOIN (
    SELECT household_id, strftime(date, '%Y-%m') AS month, count(*) AS n, sum(amount) AS total
    FROM ledger
    GROUP BY ALL
) AS held USING (household_id, month)
