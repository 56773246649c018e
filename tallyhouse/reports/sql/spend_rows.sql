SELECT *, strftime(date, '%Y-%m') AS month
FROM ledger
WHERE transaction_type = 'expense' AND category NOT IN ('Transfer', 'Income')
