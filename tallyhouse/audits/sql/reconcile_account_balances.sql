-- uses: clean_lines
WITH lines AS (
    SELECT *, strftime(date, '%Y-%m') AS month, row_number() OVER (
        PARTITION BY household_id, account_number, date, amount, description) = 1 AS counts
    FROM clean_lines
    WHERE account_number IS NOT NULL
), months AS (
    SELECT household_id, account_number, month, count(*) FILTER (counts) AS transaction_count,
           sum(amount) FILTER (counts) AS net_amount,
           first(balance ORDER BY date DESC, received_at DESC, file_id DESC, line_no) AS closing
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (closing),
       lag(closing) OVER (PARTITION BY household_id, account_number ORDER BY month)
           AS opening_balance,
       closing AS closing_balance, closing - opening_balance - net_amount AS unexplained,
       CASE WHEN unexplained IS NULL THEN 'no_balance'
            WHEN unexplained = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM months
