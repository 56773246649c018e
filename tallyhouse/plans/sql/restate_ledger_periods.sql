-- uses: combine_feeds
WITH periods AS (
    SELECT household_id, source, min(date) AS opens, max(date) AS closes
    FROM combine_feeds
    GROUP BY ALL
), fates AS (
    SELECT household_id, source, date, amount,
           if(date BETWEEN opens AND closes, 'removed', 'kept') AS fate
    FROM ledger JOIN periods USING (household_id, source)
    UNION ALL
    SELECT household_id, source, date, amount, 'added' FROM combine_feeds
)
SELECT household_id, source, strftime(date, '%Y-%m') AS month,
       count(*) FILTER (fate = 'kept') AS kept_count,
       count(*) FILTER (fate = 'removed') AS removed_count,
       count(*) FILTER (fate = 'added') AS added_count,
       sum(if(fate = 'added', 0, amount)) AS total_before,
       sum(if(fate = 'removed', 0, amount)) AS total_after
FROM fates
GROUP BY ALL
HAVING removed_count + added_count > 0
