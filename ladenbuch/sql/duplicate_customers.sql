SELECT * FROM (
    WITH RECURSIVE mails AS (
        SELECT DISTINCT Customer_Ref, lower(trim(Email, E' \t\n\r')) AS mail FROM crm_customers WHERE trim(Email, E' \t\n\r') <> ''
    ),
    reached AS (
        SELECT DISTINCT Customer_Ref, Customer_Ref AS other FROM crm_customers
        UNION
        SELECT r.Customer_Ref, b.Customer_Ref FROM reached r
        JOIN mails a ON a.Customer_Ref = r.other JOIN mails b ON b.mail = a.mail
    ),
    spent AS (SELECT Customer_Ref AS other, sum(CAST(Revenue_EUR AS DECIMAL(38,2))) AS revenue FROM silver GROUP BY 1)
    SELECT Customer_Ref, min(other) AS Person_Ref, count(*) AS Person_Refs, coalesce(sum(revenue), 0)::DOUBLE AS Person_Revenue_EUR
    FROM reached LEFT JOIN spent USING (other) GROUP BY 1
)
