SELECT Order_Count, CLV_EUR, Avg_Order_EUR, Avg_Feedback, Total_Returns,
       CASE WHEN CLV_EUR >= (SELECT quantile_cont(s, 0.5) FROM (
                SELECT sum(CAST(Revenue_EUR AS DECIMAL(38,2)))::DOUBLE AS s FROM fact GROUP BY Customer_Key) WHERE s IS NOT NULL)
            THEN 'High-CLV' ELSE 'Low-CLV' END AS CLV_Segment
FROM (
    SELECT s.Customer_Ref, count(s.Transaction_ID) AS Order_Count,
           sum(CAST(s.Revenue_EUR AS DECIMAL(38,2)))::DOUBLE AS CLV_EUR,
           sum(CAST(s.Revenue_EUR AS DECIMAL(38,2)))::DOUBLE / count(s.Revenue_EUR) AS Avg_Order_EUR,
           avg(s.Customer_Feedback) AS Avg_Feedback, sum(s.Return_Status)::BIGINT AS Total_Returns
    FROM silver s GROUP BY s.Customer_Ref
)
