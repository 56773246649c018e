-- uses: rule_matches, usable_rules
SELECT rule_no, pattern, category,
       count(wins) AS matched_count, count(*) FILTER (wins) AS won_count,
       sum(if(wins, amount, 0)) AS won_amount,
       CASE WHEN rule_no NOT IN (SELECT rule_no FROM usable_rules WHERE scope = 'shared')
                THEN 'unusable'
            WHEN matched_count = 0 THEN 'unused'
            WHEN won_count = 0 THEN 'never_wins'
            ELSE 'active' END AS status
FROM category_rules
LEFT JOIN (SELECT rule_no, wins, amount FROM ledger JOIN rule_matches USING (description))
    USING (rule_no)
GROUP BY rule_no, pattern, category
