-- uses: parsed_lines
WITH banks AS (
    SELECT household_id, unnest(['Bank_A', 'Bank_B']) AS source
    FROM (SELECT household_id FROM parsed_lines UNION SELECT household_id FROM statement_files)
), files AS (
    SELECT household_id, source, count(file_id) AS file_count
    FROM banks LEFT JOIN statement_files USING (household_id, source)
    GROUP BY ALL
)
SELECT household_id, source, file_count, count(line_no) AS line_count,
       count(*) FILTER (reason = 'bad_date' OR bad_money) AS invalid_lines,
       count(*) FILTER (reason = 'missing_amount' AND year(date) IN (2024, 2025))
           AS null_amount_lines,
       CASE WHEN file_count = 0 AND line_count = 0 THEN 'no_files'
            WHEN invalid_lines > 0 THEN 'invalid_value'
            WHEN null_amount_lines > 0 THEN 'null_amount'
            WHEN count(*) FILTER (year(date) IN (2024, 2025)) = 0 THEN 'no_rows'
            ELSE 'ok' END AS verdict
FROM files LEFT JOIN parsed_lines USING (household_id, source)
GROUP BY household_id, source, file_count
