-- uses: spend_rows
WITH paydays AS (
    SELECT household_id, date AS payday,
           lead(date) OVER (PARTITION BY household_id ORDER BY date) AS next_payday,
           sum(amount) AS pay
    FROM ledger
    WHERE transaction_type = 'income' AND category = 'Income'
    GROUP BY household_id, date
    HAVING pay >= 500
)
SELECT paydays.*, count(id) AS spend_count, coalesce(sum(abs(amount)), 0) AS spend,
       pay - spend AS left_over
FROM paydays LEFT JOIN spend_rows
  ON spend_rows.household_id = paydays.household_id
 AND date >= payday AND date < coalesce(next_payday, 'infinity')
GROUP BY paydays.household_id, payday, next_payday, pay
