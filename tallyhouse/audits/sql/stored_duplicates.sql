SELECT household_id, date, amount, description, count(*) AS copies, min(id) AS first_id,
       sum(amount) - amount AS surplus_amount
FROM ledger
GROUP BY household_id, date, amount, description
HAVING copies > 1
