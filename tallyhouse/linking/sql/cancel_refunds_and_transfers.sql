-- The refunds of an item take their turns one after another, each noting the purchase it took.
WITH RECURSIVE eligible AS (
    FROM ledger WHERE category IS DISTINCT FROM 'Transfer'
), choices AS (
    SELECT refund.id AS in_id, (household_id, description, refund.amount) AS item,
           row_number() OVER (PARTITION BY item ORDER BY refund.date, refund.id) AS turn,
           list(purchase.id ORDER BY purchase.date DESC, purchase.id DESC) AS candidates
    FROM eligible AS refund JOIN eligible AS purchase USING (household_id, description)
    WHERE refund.amount > 0 AND purchase.amount = -refund.amount
      AND refund.date - purchase.date BETWEEN 0 AND 90
    GROUP BY refund.id, refund.date, household_id, description, refund.amount
), turns AS (
    SELECT item, turn, in_id, candidates[1] AS out_id, [out_id] AS taken FROM choices WHERE turn = 1
    UNION ALL
    SELECT item, choices.turn, choices.in_id,
           list_filter(candidates, lambda id: NOT list_contains(taken, id))[1] AS chosen,
           list_append(taken, chosen)
    FROM turns JOIN choices USING (item)
    WHERE choices.turn = turns.turn + 1
), refunds AS (
    SELECT out_id, in_id, 'refund' AS kind FROM turns WHERE out_id IS NOT NULL
), remaining AS (
    FROM ledger ANTI JOIN (SELECT unnest([out_id, in_id]) AS id FROM refunds) USING (id)
), transfers AS (
    SELECT sent.id AS out_id, received.id AS in_id, 'transfer' AS kind
    FROM remaining AS sent JOIN remaining AS received USING (household_id)
    WHERE sent.amount < 0 AND received.amount = -sent.amount AND received.source <> sent.source
      AND received.date - sent.date BETWEEN 0 AND 3
    QUALIFY row_number() OVER (PARTITION BY out_id ORDER BY received.date, in_id) = 1
        AND row_number() OVER (PARTITION BY in_id ORDER BY sent.date DESC, out_id) = 1
)
SELECT out_id, in_id, received.household_id, kind, received.amount,
       strftime(sent.date, '%Y-%m') AS out_month, strftime(received.date, '%Y-%m') AS in_month,
       if(sent.transaction_type = 'expense' AND sent.category <> 'Transfer', received.amount, 0)
           AS expenses_removed,
       if(received.transaction_type = 'income' AND received.category <> 'Transfer',
          received.amount, 0) AS income_removed
FROM (FROM refunds UNION ALL FROM transfers)
JOIN ledger AS sent ON sent.id = out_id
JOIN ledger AS received ON received.id = in_id
