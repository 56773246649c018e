-- uses: spend_rows
SELECT *, sum(category_total) OVER (PARTITION BY household_id, month) AS month_total,
       round(100000 * category_total / nullif(100 * month_total, 0)) / 10 AS pct_of_monthly_spend
FROM (
    SELECT household_id, month, category, sum(amount) AS category_total FROM spend_rows GROUP BY ALL
)
