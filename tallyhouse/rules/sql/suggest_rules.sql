-- uses: ruled_ledger, ledger_words
WITH unmatched AS (
    SELECT word, label, count(label) OVER (PARTITION BY word, label) AS agreeing
    FROM ruled_ledger JOIN ledger_words USING (id)
    WHERE rule_no IS NULL
)
SELECT word AS pattern, mode(label) AS category, count(label) AS labelled_count,
       max(agreeing) AS agreeing_count, count(*) AS unmatched_count
FROM unmatched
GROUP BY word
HAVING labelled_count >= 3 AND agreeing_count >= 0.8 * labelled_count
