-- uses: monthly_savings
SELECT household_id, month, savings, savings_rate_pct FROM monthly_savings WHERE month <> '2026-01'
