SELECT CASE grouping(household_id, source) WHEN 0 THEN 'source' WHEN 1 THEN 'household' ELSE 'all'
       END AS level,
       household_id, source, count(*) AS transaction_count, sum(amount) AS net_total
FROM ledger
GROUP BY ROLLUP (household_id, source)
HAVING count(*) > 0
