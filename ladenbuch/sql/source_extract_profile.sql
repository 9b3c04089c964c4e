-- Column counts are those of the declared schemas.
SELECT 'sales_master' AS source, count(*) AS row_count, 22 AS column_count FROM sales_master
UNION ALL SELECT 'crm_customers' AS source, count(*) AS row_count, 12 AS column_count FROM crm_customers
UNION ALL SELECT 'product_catalog' AS source, count(*) AS row_count, 10 AS column_count FROM product_catalog
UNION ALL SELECT 'store_metadata' AS source, count(*) AS row_count, 9 AS column_count FROM store_metadata
UNION ALL SELECT 'exchange_rates' AS source, count(*) AS row_count, 3 AS column_count FROM exchange_rates
UNION ALL SELECT 'logistics_transport' AS source, count(*) AS row_count, 9 AS column_count FROM logistics_transport
UNION ALL SELECT 'marketing_spend' AS source, count(*) AS row_count, 8 AS column_count FROM marketing_spend
UNION ALL SELECT 'inventory_levels' AS source, count(*) AS row_count, 7 AS column_count FROM inventory_levels
UNION ALL SELECT 'web_traffic' AS source, count(*) AS row_count, 12 AS column_count FROM web_traffic
