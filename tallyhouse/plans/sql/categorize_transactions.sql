-- uses: combine_feeds, usable_rules
SELECT *, coalesce(
    (SELECT arg_min(category, rule_no) FROM usable_rules
     WHERE scope = 'shared' AND contains(description, needle)),
    if(transaction_type = 'income', 'Income', 'Uncategorized')
) AS category
FROM combine_feeds
