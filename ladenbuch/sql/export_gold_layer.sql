SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'dim_stores', (SELECT count(*) FROM dim_stores)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'dim_logistics', (SELECT count(*) FROM dim_logistics)
UNION ALL SELECT 'analytics_inventory', (SELECT count(*) FROM inventory)
UNION ALL SELECT 'analytics_marketing', (SELECT count(DISTINCT Lead_Source) FROM fact)
UNION ALL SELECT 'analytics_logistics_alerts', (SELECT count(*) FROM fact WHERE Processing_Time_Days >= (SELECT P90_Days FROM p90))
UNION ALL SELECT 'analytics_revenue_simulation', (SELECT count(DISTINCT Lead_Source) FROM fact)
UNION ALL SELECT 'analytics_clv_cac', (SELECT count(DISTINCT Customer_Key) FROM fact)
