-- uses: usable_rules
-- Every description in the ledger with every shared rule that matches it.
SELECT description, text, rule_no, pattern, needle, category,
       rule_no = min(rule_no) OVER (PARTITION BY description) AS wins
FROM (SELECT DISTINCT description, upper(replace(description, 'ß', 'SS')) AS text FROM ledger)
JOIN usable_rules ON contains(text, needle)
WHERE scope = 'shared'
