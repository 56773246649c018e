-- uses: upload_texts, upload_rows
SELECT upload_texts.* EXCLUDE (csv_text, text),
       coalesce(field_names, cells) AS names,
       CASE WHEN field_separator IS NULL THEN 'unknown_source'
            WHEN NOT well_quoted THEN 'broken_quotes'
            WHEN cells IS NULL THEN 'empty'
            WHEN NOT list_has_all(
                names, [date_field, description_field, amount_field, debit_field, credit_field]
            ) THEN 'missing_field'
            ELSE 'ok' END AS status
FROM upload_texts LEFT JOIN (FROM upload_rows WHERE record_no = 1) USING (upload_id)
