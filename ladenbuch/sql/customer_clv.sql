SELECT Customer_Key,
       coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Total_Revenue,
       count(Transaction_ID) AS Order_Count,
       sum(CAST(Revenue_EUR AS DECIMAL(38,2)))::DOUBLE / count(Revenue_EUR) AS Avg_Order,
       avg(Customer_Feedback) AS Avg_Feedback,
       coalesce(sum(Return_Status), 0)::BIGINT AS Returns
FROM fact GROUP BY Customer_Key
