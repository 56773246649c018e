-- uses: monthly_category_spend, monthly_trends, monthly_savings, top_merchants, category_stats
WITH sections AS (
    SELECT household_id, 'spend' AS section, month, category, category_total AS amount,
           pct_of_monthly_spend AS pct
    FROM monthly_category_spend
    QUALIFY dense_rank() OVER (PARTITION BY household_id ORDER BY month DESC) <= 3
    UNION ALL BY NAME
    SELECT household_id, 'trends' AS section, month, total_expenses AS amount,
           total_income AS income, net_savings AS savings, expense_change_pct AS pct
    FROM monthly_trends
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY month DESC) <= 6
    UNION ALL BY NAME
    SELECT household_id, 'savings' AS section, month, expenses AS amount, income, savings,
           savings_rate_pct AS pct
    FROM monthly_savings
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY month DESC) <= 6
    UNION ALL BY NAME
    SELECT household_id, 'mean_rate' AS section, avg(savings_rate_pct) AS pct
    FROM monthly_savings
    GROUP BY household_id
    UNION ALL BY NAME
    SELECT household_id, 'merchants' AS section, category, merchant, transaction_count,
           total_amount AS amount
    FROM top_merchants
    WHERE merchant_rank <= 3
    UNION ALL BY NAME
    SELECT household_id, 'categories' AS section, category, transaction_count,
           total_amount AS amount, avg_amount
    FROM category_stats
)
SELECT household_id, section,
       row_number() OVER (
           PARTITION BY household_id, section
           ORDER BY month DESC, if(section = 'merchants', category, ''), amount, category,
                    merchant NULLS FIRST
       )::INT AS position,
       month, category, merchant, transaction_count, amount, income, savings, avg_amount, pct
FROM sections
