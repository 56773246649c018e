-- uses: upload_records
SELECT upload_id, household_id,
       cells[1] AS date_text, cells[2] AS amount_text, cells[3] AS description_text
FROM upload_records
WHERE source = 'Bank_A' AND NOT overlong
