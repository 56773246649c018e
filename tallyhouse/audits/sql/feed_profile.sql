-- uses: clean_feeds, combine_feeds
SELECT household_id, data_set, min(date) AS first_date, max(date) AS last_date,
       count(*) AS row_count,
       count(*) FILTER (amount > 0) AS income_count, count(*) FILTER (amount <= 0) AS expense_count,
       sum(greatest(amount, 0)) AS total_income, sum(least(amount, 0)) AS total_expense,
       sum(amount) AS net_total
FROM (
    SELECT *, source AS data_set FROM clean_feeds UNION ALL SELECT *, 'combined' FROM combine_feeds
)
GROUP BY ALL
