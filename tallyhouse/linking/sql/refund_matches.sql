WITH eligible AS (FROM ledger WHERE category IS DISTINCT FROM 'Transfer')
SELECT refund.id AS refund_id, purchase.id AS purchase_id, household_id, refund.amount,
       (refund.date - purchase.date)::INT AS days_after, purchase.category AS purchase_category
FROM eligible AS refund JOIN eligible AS purchase USING (household_id, description)
WHERE refund.amount > 0 AND purchase.amount = -refund.amount AND days_after BETWEEN 0 AND 90
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY days_after, purchase_id DESC) = 1
