, days AS (
    SELECT *, Updated_At::DATE AS day FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY Customer_Ref, Updated_At::DATE ORDER BY Updated_At DESC, Loyalty_Tier NULLS LAST,
                               City NULLS LAST, State NULLS LAST, Postal_Code NULLS LAST) = 1
),
starts AS (
    SELECT * FROM days
    QUALIFY coalesce((Loyalty_Tier, City, State, Postal_Code) IS DISTINCT FROM
                     lag((Loyalty_Tier, City, State, Postal_Code)) OVER (PARTITION BY Customer_Ref ORDER BY day), true)
),
versions AS (
    SELECT Customer_Ref, day AS Valid_From, lead(day) OVER w - 1 AS Valid_To, Loyalty_Tier, City, State, Postal_Code,
           row_number() OVER w AS n
    FROM starts WINDOW w AS (PARTITION BY Customer_Ref ORDER BY day)
)
SELECT v.* EXCLUDE (n), count(s."Date") AS Sales, coalesce(sum(s.Revenue_EUR::DECIMAL(38, 2)), 0)::DOUBLE AS Revenue_EUR
FROM versions v LEFT JOIN silver s ON s.Customer_Ref = v.Customer_Ref AND (n = 1 OR s."Date" >= Valid_From)
     AND s."Date" <= coalesce(Valid_To, DATE '9999-12-31')
GROUP BY ALL
