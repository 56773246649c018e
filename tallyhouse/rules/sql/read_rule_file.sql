-- uses: usable_rules
WITH firsts AS (
    SELECT rule_no, min(rule_no) OVER same AS first_no, first(category) OVER same AS first_category
    FROM usable_rules
    WHERE scope = 'shared'
    WINDOW same AS (PARTITION BY needle ORDER BY rule_no)
)
SELECT row_number() OVER (ORDER BY rule_no) AS priority,
       nullif(upper(replace(pattern, 'ß', 'SS')), '') AS pattern, nullif(category, '') AS category,
       CASE WHEN regexp_full_match(coalesce(pattern, ''), '[\t-\r\x1c-\x1f\x85\pZ]*')
                THEN 'blank_pattern'
            WHEN first_no IS NULL THEN 'blank_category'
            WHEN first_no = rule_no THEN 'ok'
            WHEN first_category = category THEN 'repeat'
            ELSE 'conflict' END AS status
FROM category_rules LEFT JOIN firsts USING (rule_no)
