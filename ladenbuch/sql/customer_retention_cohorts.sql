SELECT * FROM (
    WITH active AS (
        SELECT DISTINCT f.Customer_Key, date_trunc('month', d."Date")::DATE AS Activity_Month
        FROM fact f JOIN dim_date d ON f.Date_Key = d.Date_Key
    ),
    first_month AS (SELECT Customer_Key, min(Activity_Month) AS Cohort_Month FROM active GROUP BY 1),
    sizes AS (SELECT Cohort_Month, count(*) AS Cohort_Customers FROM first_month GROUP BY 1)
    SELECT f.Cohort_Month, a.Activity_Month,
           (datediff('month', f.Cohort_Month, a.Activity_Month))::INT AS Months_Since,
           s.Cohort_Customers, count(*) AS Active_Customers,
           100.0 * count(*) / s.Cohort_Customers AS Retention_Pct
    FROM active a JOIN first_month f ON a.Customer_Key = f.Customer_Key
    JOIN sizes s ON s.Cohort_Month = f.Cohort_Month
    GROUP BY f.Cohort_Month, a.Activity_Month, s.Cohort_Customers
)
