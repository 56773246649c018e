-- uses: usable_rules
SELECT later.scope, later.rule_no AS rule_key, later.household_id, later.pattern,
       min(earlier.rule_no) AS shadowed_by,
       arg_min(earlier.category = later.category, earlier.rule_no) AS same_category
FROM usable_rules AS later JOIN usable_rules AS earlier
  ON earlier.scope = later.scope AND earlier.household_id IS NOT DISTINCT FROM later.household_id
 AND earlier.rule_no < later.rule_no AND contains(later.needle, earlier.needle)
WHERE later.scope <> 'draft'
GROUP BY ALL
