-- uses: categorize_transactions
SELECT *, sum(category_total) OVER (PARTITION BY month) AS month_total,
       round(100000 * category_total / nullif(100 * month_total, 0)) / 10 AS pct_of_monthly_spend
FROM (
    SELECT strftime(date, '%Y-%m') AS month, category,
           count(DISTINCT household_id) AS household_count, sum(amount) AS category_total
    FROM categorize_transactions
    WHERE transaction_type = 'expense' AND category NOT IN ('Transfer', 'Income')
    GROUP BY ALL
)
