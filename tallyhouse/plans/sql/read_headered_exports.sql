-- uses: upload_records
SELECT upload_id, household_id,
       cells[list_position(names, 'BSB Number')] AS bsb_number,
       cells[list_position(names, 'Account Number')] AS account_number,
       cells[list_position(names, 'Transaction Date')] AS transaction_date,
       cells[list_position(names, 'Narration')] AS narration,
       cells[list_position(names, 'Cheque Number')] AS cheque_number,
       cells[list_position(names, 'Debit')] AS debit,
       cells[list_position(names, 'Credit')] AS credit,
       cells[list_position(names, 'Balance')] AS balance,
       cells[list_position(names, 'Transaction Type')] AS transaction_type
FROM upload_records
WHERE source = 'Bank_B' AND NOT overlong
