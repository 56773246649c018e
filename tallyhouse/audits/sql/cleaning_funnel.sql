-- uses: parsed_lines, combine_feeds
WITH stages AS (
    SELECT household_id, source, count(*) AS loaded, count(reason) AS rejected,
           count(DISTINCT (date, amount, description)) FILTER (reason IS NULL) AS different,
           count(DISTINCT (date, amount, description))
               FILTER (reason IS NULL AND year(date) IN (2024, 2025)) AS dated
    FROM parsed_lines
    GROUP BY ALL
)
SELECT household_id, source, loaded, rejected, loaded - rejected - different AS duplicates,
       different - dated AS outside_window, dated - count(date) AS cross_feed_duplicates,
       count(date) AS kept
FROM stages LEFT JOIN combine_feeds USING (household_id, source)
GROUP BY household_id, source, loaded, rejected, different, dated
