-- uses: spend_rows
WITH labels AS (
    SELECT household_id, category,
           (row_number() OVER (PARTITION BY household_id ORDER BY category))::INT AS position
    FROM (SELECT DISTINCT household_id, category FROM spend_rows)
)
SELECT household_id, month, category, position, abs(coalesce(sum(amount), 0)) AS amount
FROM labels
JOIN (SELECT DISTINCT household_id, month FROM spend_rows) USING (household_id)
LEFT JOIN spend_rows USING (household_id, month, category)
GROUP BY ALL
