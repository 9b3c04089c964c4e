SELECT CASE WHEN t >= (SELECT quantile_cont(t2, 0.5) FROM (
                SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS t2 FROM fact GROUP BY Customer_Key))
            THEN 'Star' ELSE 'Optimize' END AS Quadrant,
       count(*) AS customers
FROM (SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS t FROM fact GROUP BY Customer_Key)
GROUP BY 1
