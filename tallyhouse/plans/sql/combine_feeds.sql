-- uses: clean_feeds
SELECT household_id, date, amount, description, transaction_type, min(source) AS source
FROM clean_feeds
GROUP BY ALL
