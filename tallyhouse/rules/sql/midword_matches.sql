-- uses: rule_matches
-- With a space around the text, each excerpt is an occurrence and one character on either side.
WITH excerpts AS (
    SELECT *, substr(' ' || text || ' ', start, length(needle) + 2) AS excerpt
    FROM (SELECT *, unnest(generate_series(1, length(text))) AS start FROM rule_matches WHERE wins)
    WHERE substr(text, start, length(needle)) = needle
), cutting AS (
    SELECT description, rule_no, pattern, category
    FROM excerpts
    GROUP BY ALL
    HAVING bool_and(regexp_matches(excerpt, '^\pL\pL|\pL\pL$'))
)
SELECT cutting.*, count(*) AS transaction_count, sum(amount) AS total_amount
FROM cutting JOIN ledger USING (description)
GROUP BY ALL
