-- uses: ruled_ledger, usable_rules
WITH own AS (
    SELECT household_id, description, min(rule_no) AS rule_id,
           arg_min(category, rule_no) AS own_category
    FROM (
        SELECT DISTINCT household_id, description, upper(replace(description, 'ß', 'SS')) AS text
        FROM ledger
    ) JOIN usable_rules USING (household_id)
    WHERE contains(text, needle)
    GROUP BY ALL
)
SELECT id, household_id, coalesce(own_category, ruled) AS category,
       CASE WHEN rule_id IS NOT NULL THEN 'household'
            WHEN rule_no IS NOT NULL THEN 'shared'
            ELSE 'default' END AS decided_by,
       rule_id, CASE WHEN rule_id IS NULL THEN rule_no END AS rule_no
FROM ruled_ledger LEFT JOIN own USING (household_id, description)
