-- uses: monthly_cash_flow
SELECT household_id, month, expenses AS total_expenses, income AS total_income,
       lag(expenses) OVER (PARTITION BY household_id ORDER BY month) AS prev_month_expenses,
       round(100000 * (expenses - prev_month_expenses) / nullif(100 * prev_month_expenses, 0)) / 10
           AS expense_change_pct,
       income - expenses AS net_savings
FROM monthly_cash_flow
