-- uses: parsed_lines, categorize_transactions
WITH steps(step_no, step, source) AS (
    VALUES (1, 'load_signed_feed', 'Bank_A'), (2, 'load_debit_credit_feed', 'Bank_B'),
           (3, 'combine_feeds', NULL), (4, 'categorize_transactions', NULL),
           (5, 'store_ledger', NULL)
), lines AS (
    SELECT step_no, count(line_no) AS rows_in, count(reason) AS rejected
    FROM steps LEFT JOIN parsed_lines USING (source)
    WHERE step_no < 3
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT source, household_id, date, amount, description,
           year(date) IN (2024, 2025) AS kept
    FROM parsed_lines
    WHERE reason IS NULL
), loads AS (
    SELECT step_no, step, rows_in, rejected, rows_in - rejected - count(date) AS duplicates,
           count(*) FILTER (year(date) < 2024) AS before_window,
           count(*) FILTER (year(date) > 2025) AS after_window,
           count(*) FILTER (kept) AS rows_out, 0 AS uncategorized,
           coalesce(sum(amount) FILTER (kept), 0) AS total_amount,
           min(date) FILTER (kept) AS first_date, max(date) FILTER (kept) AS last_date
    FROM lines JOIN steps USING (step_no) LEFT JOIN listed USING (source)
    GROUP BY step_no, step, rows_in, rejected
)
FROM loads
UNION ALL
SELECT step_no, step, if(step_no = 3, listings, count(*)) AS rows_in, 0, rows_in - count(*), 0, 0,
       count(*), count(*) FILTER (step_no > 3 AND category = 'Uncategorized'), sum(amount),
       min(date), max(date)
FROM steps, categorize_transactions, (SELECT sum(rows_out)::BIGINT AS listings FROM loads)
WHERE step_no >= 3
GROUP BY step_no, step, listings
