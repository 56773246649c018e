-- uses: spend_rows
SELECT household_id, month,
       abs(sum(if(category = 'Supermarkets', amount, 0))) AS supermarkets,
       abs(sum(if(category = 'Eating Out', amount, 0))) AS eating_out,
       abs(sum(if(category = 'Fuel & Fares', amount, 0))) AS fuel_fares,
       abs(sum(if(category = 'Web Orders', amount, 0))) AS web_orders,
       abs(sum(if(category = 'Clothing', amount, 0))) AS clothing,
       abs(sum(if(category = 'Health & Care', amount, 0))) AS health_care,
       abs(sum(if(category = 'Leisure', amount, 0))) AS leisure,
       abs(sum(if(category = 'Tools & Garden', amount, 0))) AS tools_garden,
       abs(sum(if(category = 'Sport', amount, 0))) AS sport,
       abs(sum(if(category = 'Gadgets', amount, 0))) AS gadgets,
       abs(sum(if(category = 'Pets', amount, 0))) AS pets,
       abs(sum(if(category = 'Holidays', amount, 0))) AS holidays,
       abs(sum(if(category = 'Home', amount, 0))) AS home,
       abs(sum(if(category = 'Power & Phone', amount, 0))) AS power_phone,
       abs(sum(if(category = 'Cover', amount, 0))) AS cover,
       abs(sum(if(category = 'Cash', amount, 0))) AS cash,
       abs(sum(if(category = 'Bank Fees', amount, 0))) AS bank_fees,
       abs(sum(if(category = 'Uncategorized', amount, 0))) AS uncategorized,
       abs(sum(if(category IN (
           'Supermarkets', 'Eating Out', 'Fuel & Fares', 'Web Orders', 'Clothing', 'Health & Care',
           'Leisure', 'Tools & Garden', 'Sport', 'Gadgets', 'Pets', 'Holidays', 'Home',
           'Power & Phone', 'Cover', 'Cash', 'Bank Fees', 'Uncategorized'
       ), 0, amount))) AS other
FROM spend_rows
GROUP BY ALL
