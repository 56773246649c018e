-- uses: upload_records
WITH stripped AS (
    SELECT *, list_transform(
        [date_field, amount_field, debit_field, credit_field, description_field],
        lambda name: CASE WHEN name IS NOT NULL THEN nullif(regexp_replace(
            cells[list_position(names, name)],
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') END) AS texts
    FROM upload_records
    WHERE NOT overlong
), typed AS (
    SELECT *, translate(texts[1], '.-', '//') AS slashed,
           CASE WHEN date_order = 'YMD' AND regexp_full_match(slashed, '\d{4}/\d\d?/\d\d?')
                    THEN try_strptime(slashed, '%Y/%m/%d')
                WHEN NOT regexp_full_match(slashed, '\d\d?/\d\d?/\d{4}') THEN NULL
                WHEN date_order = 'DMY' THEN try_strptime(slashed, '%d/%m/%Y')
                WHEN date_order = 'MDY' THEN try_strptime(slashed, '%m/%d/%Y') END::DATE AS date,
           list_transform(texts, lambda printed: try_cast(regexp_extract(
               replace(replace(printed, if(decimal_mark = ',', '.', ','), ''), ',', '.'),
               '^[+-]?\d{1,12}(\.\d+)?$') AS DECIMAL(18, 2))) AS money
    FROM stripped
), clean AS (
    SELECT household_id, date, source, upper(replace(texts[5], 'ß', 'SS')) AS description,
           if(amount_field IS NOT NULL, money[2],
              coalesce(money[4], if(negate_debit, -money[3], money[3]), 0)) AS amount
    FROM typed
    WHERE year(date) IN (2024, 2025) AND list_count(texts[2:4]) = list_count(money[2:4])
)
SELECT household_id, date, amount, description,
       if(amount > 0, 'income', 'expense') AS transaction_type, min(source) AS source
FROM clean
WHERE amount IS NOT NULL
GROUP BY ALL
