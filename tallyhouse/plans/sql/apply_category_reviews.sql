-- uses: labelled_ledger
SELECT id, household_id, coalesce(label, category) AS category,
       CASE WHEN label IS NOT NULL THEN review_id END AS review_id,
       label IS NOT NULL AND label IS DISTINCT FROM labelled_ledger.category AS changed
FROM labelled_ledger
