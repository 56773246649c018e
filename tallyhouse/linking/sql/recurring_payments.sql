WITH paid AS (
    SELECT household_id, description, transaction_type, date, sum(amount) AS amount,
           (date - lag(date) OVER (
               PARTITION BY household_id, description, transaction_type ORDER BY date))::INT AS gap
    FROM ledger
    WHERE description IS NOT NULL AND amount <> 0
    GROUP BY household_id, description, transaction_type, date
)
SELECT household_id, description, transaction_type,
       CASE WHEN avg((gap BETWEEN 6 AND 8)::INT) >= 0.75 THEN 'weekly'
            WHEN avg((gap BETWEEN 13 AND 15)::INT) >= 0.75 THEN 'fortnightly'
            WHEN avg((gap BETWEEN 27 AND 33)::INT) >= 0.75 THEN 'monthly'
            WHEN avg((gap BETWEEN 88 AND 94)::INT) >= 0.75 THEN 'quarterly' END AS cadence,
       count(*) AS payment_days, min(date) AS first_date, max(date) AS last_date,
       arg_min(amount, date) AS first_amount, arg_max(amount, date) AS last_amount,
       max(date) + quantile_disc(gap, 0.5) AS next_due
FROM paid
GROUP BY household_id, description, transaction_type
HAVING payment_days >= 4 AND cadence IS NOT NULL
