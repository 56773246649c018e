-- uses: spend_rows
SELECT household_id AS holder, category, avg(size) AS mean, stddev_samp(size) AS deviation
FROM (SELECT *, ln(abs(amount)) AS size FROM spend_rows WHERE amount <> 0)
WHERE date < '2025-01-01'
GROUP BY category, ROLLUP (household_id)
HAVING count(*) >= 10 AND count(DISTINCT size) > 1
