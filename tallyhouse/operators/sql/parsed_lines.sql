-- Every distinct line of both feeds, parsed, with the reason why it cannot be loaded, if any.
-- Each list holds date, amount, debit, credit, balance, description and account number.
WITH lines AS (
    SELECT 'Bank_A' AS source, file_id, line_no, household_id, received_at,
           [date, amount, NULL, NULL, NULL, description, NULL] AS raw
    FROM signed_feed
    UNION
    SELECT 'Bank_B', file_id, line_no, household_id, received_at,
           [transaction_date, NULL, debit, credit, balance, narration, account_number]
    FROM debit_credit_feed
), stripped AS (
    SELECT *, list_transform(raw, lambda field: nullif(regexp_replace(
        field, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '')) AS texts
    FROM lines
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(texts[1], '\d\d?/\d\d?/\d{4}') AND texts[1] NOT LIKE '%0000'
                THEN try_strptime(texts[1], '%d/%m/%Y')::DATE END AS date,
           list_transform(texts, lambda field: try_cast(regexp_extract(
               replace(field, ',', ''), '^[+-]?\d{1,12}(\.\d+)?$') AS DECIMAL(18, 2))) AS money
    FROM stripped
), judged AS (
    SELECT *,
           texts[2] IS NOT NULL AND money[2] IS NULL AS bad_amount,
           texts[3] IS NOT NULL AND money[3] IS NULL AS bad_debit,
           texts[4] IS NOT NULL AND money[4] IS NULL AS bad_credit
    FROM typed
)
SELECT source, file_id, line_no, household_id, received_at, raw, date,
       if(source = 'Bank_A', money[2], coalesce(money[4], money[3], 0))::DECIMAL(18, 2) AS amount,
       money[5] AS balance,
       upper(replace(texts[6], 'ß', 'SS')) AS description,
       texts[7] AS account_number,
       bad_amount OR bad_debit OR bad_credit AS bad_money,
       CASE WHEN texts[1] IS NULL THEN 'missing_date'
            WHEN date IS NULL THEN 'bad_date'
            WHEN source = 'Bank_A' AND texts[2] IS NULL THEN 'missing_amount'
            WHEN bad_amount THEN 'bad_amount'
            WHEN bad_debit THEN 'bad_debit'
            WHEN bad_credit THEN 'bad_credit' END AS reason
FROM judged
