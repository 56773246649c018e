-- uses: ruled_ledger
WITH judged AS (SELECT label, ruled FROM ruled_ledger WHERE label IS NOT NULL)
SELECT category, count(*) FILTER (label = category) AS labelled_count,
       count(*) FILTER (ruled = category) AS predicted_count,
       count(*) FILTER (ruled = label) AS correct_count,
       correct_count / nullif(predicted_count, 0) AS precision_ratio,
       correct_count / nullif(labelled_count, 0) AS recall_ratio
FROM (SELECT label AS category FROM judged UNION SELECT ruled FROM judged)
JOIN judged ON category IN (label, ruled)
GROUP BY category
