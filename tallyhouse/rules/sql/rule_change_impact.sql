-- uses: ruled_ledger, usable_rules
SELECT current_category, draft_category, count(*) AS transaction_count,
       count(DISTINCT household_id) AS household_count, sum(amount) AS total_amount,
       current_category <> draft_category AS changed
FROM (
    SELECT household_id, amount, ruled AS current_category, coalesce((
        SELECT arg_min(category, rule_no) FROM usable_rules
        WHERE scope = 'draft' AND contains(text, needle)
    ), fallback) AS draft_category
    FROM (SELECT *, upper(replace(description, 'ß', 'SS')) AS text FROM ruled_ledger)
)
GROUP BY current_category, draft_category
