SELECT (SELECT P90_Days FROM p90) AS P90_Days,
       (SELECT count(*) FROM fact WHERE Processing_Time_Days >= (SELECT P90_Days FROM p90)) AS Alert_Count,
       100.0 * (SELECT count(*) FROM fact WHERE Processing_Time_Days >= (SELECT P90_Days FROM p90)) / count(*) AS Alert_Share_Pct,
       avg(Processing_Time_Days) AS Avg_Days, min(Processing_Time_Days) AS Min_Days, max(Processing_Time_Days) AS Max_Days
FROM fact
