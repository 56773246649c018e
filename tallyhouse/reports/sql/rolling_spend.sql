-- uses: spend_rows
WITH daily AS (SELECT household_id, date, sum(abs(amount)) AS spend FROM spend_rows GROUP BY ALL)
SELECT household_id, daily.date, daily.spend AS day_spend,
       sum(if(daily.date - past.date < 7, past.spend, 0)) AS spend_7d,
       sum(if(daily.date - past.date < 30, past.spend, 0)) AS spend_30d,
       sum(if(daily.date - past.date >= 30, past.spend, 0)) AS previous_30d
FROM daily JOIN daily AS past USING (household_id)
WHERE daily.date - past.date BETWEEN 0 AND 59
GROUP BY ALL
