-- uses: overview_kpis, monthly_trends, savings_chart_series, category_pivot
-- uses: monthly_category_spend, top_merchants, category_stats
SELECT household_id, panel, count(*) AS row_count, sum(figure) AS control_total
FROM (
    SELECT household_id, 'overview_kpis' AS panel, month_count AS figure FROM overview_kpis
    UNION ALL
    SELECT household_id, 'monthly_trends', net_savings FROM monthly_trends
    UNION ALL
    SELECT household_id, 'savings_chart_series', savings FROM savings_chart_series
    UNION ALL
    SELECT household_id, 'category_pivot', list_sum([*COLUMNS(* EXCLUDE (household_id, month))])
    FROM category_pivot
    UNION ALL
    SELECT household_id, 'monthly_category_spend', category_total FROM monthly_category_spend
    UNION ALL
    SELECT household_id, 'top_merchants', total_amount FROM top_merchants
    UNION ALL
    SELECT household_id, 'category_stats', total_amount FROM category_stats
)
GROUP BY ALL
