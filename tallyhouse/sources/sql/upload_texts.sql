-- Every upload with its layout and the pattern of one field; a layout's separator is punctuation.
SELECT *,
       regexp_full_match(text, format('(?:{0}(?:\{1}|\r?\n))*{0}', field, field_separator))
           AS well_quoted
FROM (
    SELECT *,
           regexp_replace(csv_text, '^\x{FEFF}', '') AS text,
           format('(?:"(?:[^"]|"")*"|[^"\n\{}]*)', field_separator) AS field
    FROM uploads LEFT JOIN feed_layouts USING (source)
)
