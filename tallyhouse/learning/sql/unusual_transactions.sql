-- uses: spend_rows, size_baselines
SELECT id, household_id, purchases.category, amount,
       if(own.mean IS NULL, 'shared', 'household') AS baseline,
       exp(coalesce(own.mean, pooled.mean)) AS typical_amount,
       coalesce((size - own.mean) / own.deviation, (size - pooled.mean) / pooled.deviation) AS score
FROM (SELECT *, ln(abs(amount)) AS size FROM spend_rows WHERE amount <> 0) AS purchases
LEFT JOIN size_baselines AS own ON own.category = purchases.category AND own.holder = household_id
LEFT JOIN (FROM size_baselines WHERE holder IS NULL) AS pooled
       ON pooled.category = purchases.category
WHERE date >= '2025-01-01' AND score > 3
