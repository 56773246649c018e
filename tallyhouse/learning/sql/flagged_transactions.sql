-- The review queue of screen_new_statements, without its learned suggestions.
-- uses: categorize_transactions, size_baselines
WITH scored AS (
    SELECT incoming.*, if(own.mean IS NULL, 'shared', 'household') AS kind,
           ln(if(amount < 0, -amount, NULL)) AS size,
           coalesce((size - own.mean) / own.deviation, (size - pooled.mean) / pooled.deviation)
               AS deviations
    FROM categorize_transactions AS incoming
    LEFT JOIN size_baselines AS own
           ON own.category = incoming.category AND own.holder = household_id
    LEFT JOIN (FROM size_baselines WHERE holder IS NULL) AS pooled
           ON pooled.category = incoming.category
)
SELECT household_id, date, amount, description, category,
       if(deviations > 3, kind, NULL) AS baseline, if(deviations > 3, deviations, NULL) AS score
FROM scored
WHERE deviations > 3 OR category = 'Uncategorized'
