-- uses: monthly_category_spend
SELECT household_id, month, category, abs(category_total) AS category_total, pct_of_monthly_spend
FROM monthly_category_spend
QUALIFY month = max(month) OVER (PARTITION BY household_id)
