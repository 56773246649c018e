-- uses: clean_lines
SELECT household_id, source, file_id, count(*) AS transaction_count,
       count(*) FILTER (file_id = first_file) AS new_count,
       transaction_count - new_count AS repeated_count, new_count = 0 AS redundant
FROM (
    SELECT DISTINCT household_id, source, date, amount, description, file_id,
           first(file_id) OVER (
               PARTITION BY household_id, source, date, amount, description
               ORDER BY received_at, file_id
           ) AS first_file
    FROM clean_lines
)
GROUP BY household_id, source, file_id
