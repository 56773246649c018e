-- uses: monthly_cash_flow
WITH counted AS (
    SELECT *, strftime(date, '%Y-%m') AS month,
           sum(abs(amount)) OVER (PARTITION BY household_id, month, category) AS category_total
    FROM ledger
    WHERE transaction_type = 'expense' AND category <> 'Transfer'
), usual AS (
    SELECT household_id, quantile_disc(expenses, 0.5) AS median_expenses
    FROM monthly_cash_flow
    GROUP BY ALL
    HAVING count(*) >= 6 AND median_expenses > 0
)
SELECT household_id, month, expenses AS total_expenses, median_expenses,
       first(category ORDER BY category_total DESC, category) AS top_category,
       max(category_total) AS top_category_total,
       first(id ORDER BY abs(amount) DESC, id) AS largest_id,
       first(amount ORDER BY abs(amount) DESC, id) AS largest_amount
FROM monthly_cash_flow JOIN usual USING (household_id) JOIN counted USING (household_id, month)
WHERE 2 * expenses > 3 * median_expenses
GROUP BY ALL
