SELECT household_id, source, file_id, max(file_name) AS file_name,
       count(DISTINCT line_no) AS line_count, count(line_no) - line_count AS redelivered_count,
       sum(line_count) OVER (PARTITION BY household_id, source)::BIGINT AS feed_total
FROM (
    SELECT household_id, 'Bank_A' AS source, file_id, line_no, NULL AS file_name FROM signed_feed
    UNION ALL
    SELECT household_id, 'Bank_B', file_id, line_no, NULL FROM debit_credit_feed
    UNION ALL
    SELECT household_id, source, file_id, NULL, file_name FROM statement_files
)
GROUP BY household_id, source, file_id
