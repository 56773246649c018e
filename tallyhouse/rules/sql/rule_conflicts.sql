-- uses: rule_matches
SELECT winner.rule_no AS winner_rule_no, loser.rule_no AS loser_rule_no,
       winner.category AS winner_category, loser.category AS loser_category,
       count(*) AS transaction_count, sum(amount) AS total_amount, min(description) AS example
FROM ledger
JOIN rule_matches AS winner USING (description)
JOIN rule_matches AS loser USING (description)
WHERE winner.wins AND loser.category <> winner.category
GROUP BY ALL
