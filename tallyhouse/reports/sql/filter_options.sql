-- uses: spend_rows
SELECT household_id, 'month' AS kind, month AS value,
       dense_rank() OVER (PARTITION BY household_id ORDER BY month DESC)::INT AS position
FROM spend_rows
UNION
SELECT household_id, 'category', category,
       dense_rank() OVER (PARTITION BY household_id ORDER BY category)::INT
FROM spend_rows
WHERE category <> 'Uncategorized'
UNION
SELECT household_id, 'source', source,
       dense_rank() OVER (PARTITION BY household_id ORDER BY source)::INT
FROM ledger
