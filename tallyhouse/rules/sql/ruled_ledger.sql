-- uses: labelled_ledger, rule_matches
-- The labelled ledger with the winning shared rule and the category that results.
SELECT labelled_ledger.*, winner.rule_no,
       if(transaction_type = 'income', 'Income', 'Uncategorized') AS fallback,
       coalesce(winner.category, fallback) AS ruled
FROM labelled_ledger LEFT JOIN (FROM rule_matches WHERE wins) AS winner USING (description)
