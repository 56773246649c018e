-- uses: spend_rows
WITH recent AS (
    SELECT *, month(date) AS month_no FROM spend_rows WHERE year(date) IN (2024, 2025)
), comparable AS (
    SELECT household_id, month_no, count(*) OVER (PARTITION BY household_id)::INT AS months_compared
    FROM recent
    GROUP BY household_id, month_no
    HAVING count(DISTINCT year(date)) = 2
)
SELECT household_id, category, months_compared,
       sum(if(year(date) = 2024, abs(amount), 0)) AS spend_2024,
       sum(if(year(date) = 2025, abs(amount), 0)) AS spend_2025,
       round(100000 * (spend_2025 - spend_2024) / nullif(100 * spend_2024, 0)) / 10 AS change_pct
FROM recent JOIN comparable USING (household_id, month_no)
GROUP BY household_id, category, months_compared
