-- uses: monthly_category_spend
WITH ranked AS (
    SELECT household_id, month, category, category_total,
           rank() OVER (PARTITION BY household_id, month ORDER BY category_total)::INT AS spend_rank
    FROM monthly_category_spend
)
SELECT ranked.*, earlier.spend_rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
  ON earlier.household_id = ranked.household_id AND earlier.category = ranked.category
 AND earlier.month = strftime((ranked.month || '-01')::DATE - 1, '%Y-%m')
