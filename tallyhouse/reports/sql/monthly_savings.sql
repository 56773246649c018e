-- uses: monthly_cash_flow
SELECT household_id, month, income, expenses, income - expenses AS savings, savings_rate_pct
FROM monthly_cash_flow
WHERE income > 0
