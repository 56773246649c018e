SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY id) <= 10
