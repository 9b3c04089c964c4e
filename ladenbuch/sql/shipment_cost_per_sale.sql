SELECT * FROM (
    WITH cost AS (SELECT Shipping_ID, max(Cost_EUR) AS c FROM logistics_transport GROUP BY 1),
    sales AS (
        SELECT f.Transaction_ID, f.Channel, f.Revenue_EUR, l.Shipping_ID
        FROM fact f JOIN dim_logistics l ON f.Logistics_Key = l.Logistics_Key
    ),
    lines AS (SELECT Shipping_ID, count(*) AS n FROM sales GROUP BY 1),
    shared AS (
        SELECT s.*, cost.c, cost.c / lines.n AS share
        FROM sales s LEFT JOIN lines ON lines.Shipping_ID IS NOT DISTINCT FROM s.Shipping_ID
        LEFT JOIN cost ON cost.Shipping_ID = s.Shipping_ID
    )
    SELECT Channel, count(*) AS Sales, count(DISTINCT Shipping_ID) AS Shipments,
           count(*) FILTER (WHERE c IS NULL) AS Sales_Without_Carrier_Cost,
           sum(CAST(share AS DECIMAL(38,10)))::DOUBLE AS Carrier_Cost_EUR,
           sum(CAST(share AS DECIMAL(38,10)))::DOUBLE / NULLIF(count(*) - count(*) FILTER (WHERE c IS NULL), 0) AS Cost_per_Sale_EUR,
           100.0 * sum(CAST(share AS DECIMAL(38,10)))::DOUBLE / coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Cost_Share_of_Revenue_Pct
    FROM shared GROUP BY 1
)
