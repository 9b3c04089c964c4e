, booked AS (SELECT DISTINCT * FROM goods_receipts),
sums AS (
    SELECT o.Order_Line_Id, r.Received_At, o.Ordered_Qty,
           sum(coalesce(r.Received_Qty, 0)) OVER (PARTITION BY o.Order_Line_Id ORDER BY r.Received_At) AS so_far
    FROM purchase_orders o JOIN booked r USING (Order_Line_Id)
),
complete AS (SELECT Order_Line_Id, min(Received_At) AS done FROM sums WHERE so_far >= Ordered_Qty GROUP BY 1),
planned AS (SELECT Product_SKU, arg_max(Lead_Time_Days, (Updated_At, Lead_Time_Days)) AS days FROM product_catalog GROUP BY 1),
lines AS (
    SELECT Product_SKU, days, (epoch_us(done) - epoch_us(Ordered_At)) / 86400000000.0::DOUBLE AS lead
    FROM purchase_orders LEFT JOIN complete USING (Order_Line_Id) LEFT JOIN planned USING (Product_SKU)
)
SELECT Product_SKU, count(*) AS Order_Lines, count(lead) AS Completed_Lines, avg(lead) AS Avg_Lead_Days,
       quantile_cont(lead, 0.9) AS P90_Lead_Days, any_value(days) AS Planned_Lead_Days,
       CASE WHEN any_value(days) IS NOT NULL THEN count(*) FILTER (WHERE lead > days) END AS Late_Lines
FROM lines GROUP BY 1
