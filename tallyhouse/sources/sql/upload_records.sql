-- uses: checked_uploads, upload_rows
-- The data records of the readable uploads.
SELECT *, len(cells) > len(names) AS overlong
FROM checked_uploads JOIN upload_rows USING (upload_id)
WHERE status = 'ok' AND (record_no > 1 OR field_names IS NOT NULL)
