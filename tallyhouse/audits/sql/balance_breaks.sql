-- uses: parsed_lines
SELECT line.file_id, line.line_no, line.household_id, line.amount, line.balance AS printed_balance,
       earlier.balance + line.amount AS expected_balance,
       printed_balance - expected_balance AS difference
FROM parsed_lines AS line JOIN parsed_lines AS earlier
  ON earlier.file_id = line.file_id AND earlier.line_no = line.line_no::BIGINT + 1
WHERE NOT line.bad_money AND difference <> 0
