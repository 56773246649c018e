-- uses: ruled_ledger, rule_matches
WITH chosen AS (
    FROM rule_matches
    WHERE needle = text OR length(needle) >= 4
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY needle <> text, rule_no) = 1
)
SELECT id, coalesce(chosen.category, fallback) AS category,
       CASE needle = text WHEN true THEN 'exact' WHEN false THEN 'substring' ELSE 'default' END
           AS match_kind,
       chosen.rule_no, coalesce(chosen.category, fallback) <> ruled AS differs
FROM ruled_ledger LEFT JOIN chosen USING (description)
