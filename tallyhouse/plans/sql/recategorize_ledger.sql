-- uses: ruled_ledger
SELECT id, household_id, amount, category AS old_category, ruled AS new_category, rule_no
FROM ruled_ledger
WHERE label IS NULL AND ruled IS DISTINCT FROM category
