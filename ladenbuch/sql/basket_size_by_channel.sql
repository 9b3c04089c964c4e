SELECT date_trunc('month', d."Date")::DATE AS Month, l.Channel, count(*) AS Orders, avg(o.lines) AS Avg_Lines,
       coalesce(sum(o.rev), 0)::DOUBLE / count(*) AS Avg_Basket_EUR
FROM (SELECT Logistics_Key, count(*) AS lines, sum(CAST(Revenue_EUR AS DECIMAL(38,2))) AS rev, min(Date_Key) AS dk
      FROM fact GROUP BY 1) o
JOIN dim_logistics l ON l.Logistics_Key = o.Logistics_Key AND l.Shipping_ID IS NOT NULL
JOIN dim_date d ON d.Date_Key = o.dk
GROUP BY 1, 2
