-- uses: categorize_transactions
SELECT *, 'kept' AS action FROM ledger
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (
           ORDER BY date, household_id, source, description NULLS FIRST, amount),
       *, 'inserted'
FROM categorize_transactions AS incoming
WHERE NOT EXISTS (
    FROM ledger
    WHERE household_id = incoming.household_id AND date = incoming.date AND amount = incoming.amount
      AND description IS NOT DISTINCT FROM incoming.description
)
