-- The usable rules of all lists, each with its pattern in upper case.
SELECT *, upper(replace(pattern, 'ß', 'SS')) AS needle
FROM (
    SELECT 'shared' AS scope, NULL AS household_id, rule_no, pattern, category FROM category_rules
    UNION ALL
    SELECT 'draft', NULL, rule_no, pattern, category FROM draft_rules
    UNION ALL
    SELECT 'household', household_id, rule_id, pattern, category FROM household_rules
)
WHERE regexp_matches(pattern, '[^\t-\r\x1c-\x1f\x85\pZ]')
  AND regexp_matches(category, '[^\t-\r\x1c-\x1f\x85\pZ]')
