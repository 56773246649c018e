-- uses: monthly_cash_flow
SELECT *, lag(total_expenses) OVER (ORDER BY month) AS prev_month_expenses,
       round(100000 * (total_expenses - prev_month_expenses) / nullif(100 * prev_month_expenses, 0))
           / 10 AS expense_change_pct,
       total_income - total_expenses AS net_savings
FROM (
    SELECT month, sum(expenses) AS total_expenses, sum(income) AS total_income
    FROM monthly_cash_flow
    GROUP BY ALL
)
