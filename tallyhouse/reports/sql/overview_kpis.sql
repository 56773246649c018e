-- uses: monthly_cash_flow
SELECT household_id, count(*) AS month_count, avg(expenses) AS avg_expenses,
       avg(income) AS avg_income, avg(income - expenses) AS avg_net_savings,
       avg(savings_rate_pct) AS avg_savings_rate_pct
FROM monthly_cash_flow
GROUP BY ALL
