WITH calendar AS (
    SELECT DATE '2024-01-01' + range::INT AS date FROM range(731)
), covered AS (
    SELECT DISTINCT account_id, date, true AS is_covered
    FROM statement_files JOIN calendar ON date BETWEEN period_start AND period_end
    WHERE account_id IS NOT NULL
), expected AS (
    SELECT account_id, date
    FROM (SELECT account_id, min(date) AS opens, max(date) AS closes FROM covered GROUP BY ALL)
    JOIN calendar ON date BETWEEN date_trunc('month', opens) AND last_day(closes)
)
SELECT account_id, strftime(date, '%Y-%m') AS month, count(is_covered)::INT AS covered_days,
       (count(*) - covered_days)::INT AS missing_days,
       min(date) FILTER (is_covered IS NULL) AS first_missing, missing_days = 0 AS complete
FROM expected LEFT JOIN covered USING (account_id, date)
GROUP BY account_id, month
