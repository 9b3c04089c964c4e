SELECT c.State_Full, f.Channel, d."Year", f.Is_Wholesale,
       GROUPING(c.State_Full) = 1 AS All_State, GROUPING(f.Channel) = 1 AS All_Channel,
       GROUPING(d."Year") = 1 AS All_Year, GROUPING(f.Is_Wholesale) = 1 AS All_Wholesale,
       coalesce(sum(CAST(f.Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Revenue_EUR,
       count(*) AS Orders,
       sum(CAST(f.Revenue_EUR AS DECIMAL(38,2)))::DOUBLE / count(f.Revenue_EUR) AS Avg_Order_EUR,
       coalesce(sum(f.Return_Status), 0)::BIGINT AS Returns
FROM fact f JOIN dim_customers c ON f.Customer_Key = c.Customer_Key JOIN dim_date d ON f.Date_Key = d.Date_Key
GROUP BY CUBE (c.State_Full, f.Channel, d."Year", f.Is_Wholesale)
