-- uses: upload_texts
-- Every record of the well-quoted uploads, headers included, as a list of values.
SELECT upload_id, record_no,
       list_transform(
           regexp_extract_all(
               record || field_separator, '(' || field || ')\' || field_separator, 1),
           lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
       ) AS cells
FROM (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (
        SELECT upload_id, field, field_separator,
               list_filter(
                   regexp_extract_all(text || chr(13) || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
                   lambda record: record <> ''
               ) AS records
        FROM upload_texts
        WHERE well_quoted
    )
)
