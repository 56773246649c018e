-- uses: cancel_refunds_and_transfers, monthly_cash_flow
WITH circular AS (
    SELECT unnest([out_id, in_id]) AS id FROM cancel_refunds_and_transfers
), taken_out AS (
    SELECT household_id, strftime(date, '%Y-%m') AS month,
           sum(amount) FILTER (transaction_type = 'income') AS earned,
           sum(abs(amount)) FILTER (transaction_type = 'expense') AS spent
    FROM ledger JOIN circular USING (id)
    WHERE category <> 'Transfer'
    GROUP BY ALL
), corrected AS (
    SELECT household_id, month, income AS reported_income, expenses AS reported_expenses,
           income - coalesce(earned, 0) AS income, expenses - coalesce(spent, 0) AS expenses
    FROM monthly_cash_flow LEFT JOIN taken_out USING (household_id, month)
)
SELECT *,
       CASE WHEN income > 0 THEN round(100000 * (income - expenses) / (100 * income)) / 10
       END AS savings_rate_pct,
       CASE WHEN reported_income > 0 THEN
           round(100000 * (reported_income - reported_expenses) / (100 * reported_income)) / 10
       END AS reported_savings_rate_pct
FROM corrected
