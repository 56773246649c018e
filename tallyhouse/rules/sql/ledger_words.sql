-- Each ledger row once for each of its words.
SELECT DISTINCT id,
       unnest(regexp_extract_all(upper(replace(description, 'ß', 'SS')), '\pL{4,}')) AS word
FROM ledger
