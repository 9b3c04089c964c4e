, activity AS (
    SELECT Customer_Ref, "Date" AS day FROM silver
    UNION ALL SELECT Customer_Ref, Signup_Date FROM crm_customers
    UNION ALL SELECT Customer_Ref, Event_Time::DATE FROM web_traffic
),
inactive AS (SELECT Customer_Ref AS ref FROM activity WHERE Customer_Ref IS NOT NULL GROUP BY 1 HAVING max(day) < DATE '2025-03-01')
SELECT Transaction_ID, "Date", CASE WHEN ref IS NULL THEN Customer_Ref END AS Customer_Ref, Revenue_EUR, ref IS NOT NULL AS Erased
FROM silver LEFT JOIN inactive ON ref = Customer_Ref
