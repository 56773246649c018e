SELECT household_id,
       sum(if(counts AND transaction_type = 'income', amount, 0)) AS real_income,
       sum(if(counts AND transaction_type = 'expense', amount, 0)) AS real_expense,
       sum(if(counts, amount, 0)) AS real_net,
       sum(if(counts, 0, amount)) AS transfer_net
FROM (SELECT *, category IS DISTINCT FROM 'Transfer' AS counts FROM ledger)
GROUP BY ALL
