-- uses: clean_lines
SELECT household_id, source, date, amount, description, max(lines) AS copies,
       count(*) AS file_count, amount * (copies - 1) AS lost_amount
FROM (
    SELECT household_id, source, date, amount, description, file_id, count(*) AS lines
    FROM clean_lines
    GROUP BY ALL
)
GROUP BY household_id, source, date, amount, description
HAVING copies >= 2
