, touches AS (
    SELECT DISTINCT Customer_Ref, Lead_Source AS source, (Event_Time AT TIME ZONE 'UTC')::DATE AS day
    FROM web_traffic WHERE Customer_Ref IS NOT NULL AND Lead_Source IS NOT NULL
),
sales AS (SELECT row_number() OVER () AS sale, Customer_Ref, "Date"::DATE AS sold, coalesce(Revenue_EUR, 0) AS revenue FROM silver),
pairs AS (
    SELECT sale, revenue, source, day, count(day) OVER (PARTITION BY sale) AS n, max(day) OVER (PARTITION BY sale) AS latest
    FROM sales s LEFT JOIN touches t ON t.Customer_Ref = s.Customer_Ref AND day BETWEEN sold - 30 AND sold
),
shares AS (
    SELECT sale, source, revenue / greatest(n, 1) AS linear,
           CASE WHEN day IS NOT DISTINCT FROM latest
                THEN revenue / count(*) FILTER (WHERE day IS NOT DISTINCT FROM latest) OVER (PARTITION BY sale) ELSE 0 END AS latest_share
    FROM pairs
),
parts AS (
    SELECT source, count(DISTINCT sale) AS n, sum(linear) AS a, sum(latest_share) AS b, 0 AS c FROM shares GROUP BY 1
    UNION ALL SELECT Lead_Source, 0, 0, 0, sum(Revenue_EUR) FROM silver GROUP BY 1
    UNION ALL SELECT DISTINCT source, 0, 0, 0, 0 FROM touches
    UNION ALL SELECT NULL, 0, 0, 0, 0
)
SELECT source AS Lead_Source, sum(n)::BIGINT AS Touched_Sales, sum(a) AS Linear_Revenue_EUR,
       sum(b) AS Last_Touch_Revenue_EUR, sum(c) AS Recorded_Revenue_EUR
FROM parts GROUP BY 1
