-- uses: checked_uploads, upload_records
SELECT upload_id, household_id, source, status,
       CASE WHEN status = 'ok' THEN count(overlong) END AS record_count,
       CASE WHEN status = 'ok' THEN count(*) FILTER (overlong) END AS overlong_count
FROM checked_uploads LEFT JOIN (SELECT upload_id, overlong FROM upload_records) USING (upload_id)
GROUP BY upload_id, household_id, source, status
