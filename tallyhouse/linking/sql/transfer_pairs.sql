SELECT sent.id AS out_id, received.id AS in_id, household_id, received.amount,
       sent.date AS out_date, (received.date - sent.date)::INT AS days_apart,
       (sent.category = 'Transfer' AND received.category = 'Transfer') IS NOT TRUE AS mislabelled
FROM ledger AS sent JOIN ledger AS received USING (household_id)
WHERE sent.amount < 0 AND received.amount = -sent.amount AND received.source <> sent.source
  AND days_apart BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY out_id ORDER BY days_apart, in_id) = 1
    AND row_number() OVER (PARTITION BY in_id ORDER BY days_apart, out_id) = 1
