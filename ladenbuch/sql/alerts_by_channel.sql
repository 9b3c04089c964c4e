SELECT Channel, count(*) AS Alert_Count FROM fact WHERE Processing_Time_Days >= (SELECT P90_Days FROM p90) GROUP BY 1
