SELECT Customer_Key, Total_Revenue, Order_Count, Avg_Order, Feedback, Total_Revenue AS CLV_EUR, 18.5::DOUBLE AS CAC_EUR,
       CASE WHEN Total_Revenue >= (SELECT quantile_cont(t, 0.5) FROM (SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS t FROM fact GROUP BY Customer_Key))
            THEN 'Star' ELSE 'Optimize' END AS Quadrant
FROM (
    SELECT Customer_Key, coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Total_Revenue,
           count(Transaction_ID) AS Order_Count,
           sum(CAST(Revenue_EUR AS DECIMAL(38,2)))::DOUBLE / count(Revenue_EUR) AS Avg_Order,
           avg(Customer_Feedback) AS Feedback
    FROM fact GROUP BY 1
)
