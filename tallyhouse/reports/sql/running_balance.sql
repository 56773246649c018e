SELECT *, sum(net_amount) OVER (PARTITION BY household_id, source ORDER BY date) + (
    SELECT coalesce(sum(opening_balance), 0) FROM accounts
    WHERE household_id = daily.household_id AND source = daily.source
) AS closing_balance
FROM (SELECT household_id, source, date, sum(amount) AS net_amount FROM ledger GROUP BY ALL) daily
