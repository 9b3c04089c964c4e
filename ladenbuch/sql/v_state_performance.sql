SELECT c.State_Full, count(DISTINCT f.Customer_Key) AS Unique_Customers, count(f.Transaction_ID) AS Total_Orders,
       sum(CAST(f.Revenue_EUR AS DECIMAL(38,2)))::DOUBLE AS Revenue_EUR,
       sum(CAST(f.Revenue_EUR AS DECIMAL(38,2)))::DOUBLE / count(f.Revenue_EUR) AS Avg_Order_EUR,
       avg(f.Customer_Feedback) AS Avg_Feedback, sum(f.Return_Status)::BIGINT AS Returns,
       round(sum(f.Return_Status)::DECIMAL(38,6) * 100 / count(f.Return_Status), 2)::DOUBLE AS Return_Rate_Pct
FROM fact f JOIN dim_customers c ON f.Customer_Key = c.Customer_Key GROUP BY 1
