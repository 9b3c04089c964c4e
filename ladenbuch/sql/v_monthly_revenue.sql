SELECT d."Year", d."Month", d.Month_Name, d.Quarter,
       sum(CAST(f.Revenue_EUR AS DECIMAL(38,2)))::DOUBLE AS Revenue_EUR,
       count(f.Transaction_ID) AS Orders,
       sum(CAST(f.Revenue_EUR AS DECIMAL(38,2)))::DOUBLE / count(f.Revenue_EUR) AS Avg_Order_EUR,
       sum(CAST(f.VAT_Amount AS DECIMAL(38,2)))::DOUBLE AS Total_VAT_EUR,
       sum(CAST(f.Net_Total_Calc AS DECIMAL(38,2)))::DOUBLE AS Net_Revenue_EUR
FROM fact f JOIN dim_date d ON f.Date_Key = d.Date_Key
GROUP BY 1, 2, 3, 4
