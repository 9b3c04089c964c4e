SELECT l.Processing_Time_Days, l.Is_Delayed, count(*) AS Sales
FROM fact f JOIN dim_logistics l ON f.Logistics_Key = l.Logistics_Key GROUP BY 1, 2
