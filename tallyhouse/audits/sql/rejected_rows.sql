-- uses: parsed_lines
SELECT source, file_id, line_no, household_id, reason,
       raw[list_position(['date', 'amount', 'debit', 'credit'], split_part(reason, '_', 2))]
           AS raw_value
FROM parsed_lines
WHERE reason IS NOT NULL
