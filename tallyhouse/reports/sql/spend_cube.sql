-- uses: spend_rows
SELECT month, category, source, count(*) AS transaction_count,
       count(DISTINCT household_id) AS household_count, sum(amount) AS total_amount
FROM spend_rows
GROUP BY CUBE (month, category, source)
HAVING count(*) > 0
