-- uses: top_merchants
SELECT * FROM top_merchants QUALIFY category = min(category) OVER (PARTITION BY household_id)
