SELECT household_id, source, count(*) AS total_count,
       count(*) FILTER (category IS DISTINCT FROM 'Uncategorized') AS categorized_count,
       count(*) FILTER (category = 'Uncategorized') AS uncategorized_count,
       round(1000 * categorized_count / total_count) / 10 AS categorized_pct,
       round(1000 * uncategorized_count / total_count) / 10 AS uncategorized_pct
FROM ledger
GROUP BY household_id, ROLLUP (source)
