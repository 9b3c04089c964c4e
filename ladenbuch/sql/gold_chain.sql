WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY Transaction_ID ORDER BY "Date" DESC NULLS FIRST, Ingested_At DESC) AS rn
    FROM sales_master
),
parsed AS (
    SELECT * EXCLUDE (rn),
        CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime("Date", '%Y-%m-%d')::DATE END AS d0
    FROM ranked WHERE rn = 1
),
valid AS (
    SELECT *, d0 AS Sale_Date FROM parsed
    WHERE d0 IS NOT NULL AND year(d0) BETWEEN 1678 AND 2261
),
modes AS (
    SELECT
        (SELECT Channel FROM valid WHERE Channel IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_channel,
        (SELECT Payment_Method FROM valid WHERE Payment_Method IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_payment,
        (SELECT Lead_Source FROM valid WHERE Lead_Source IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_lead
),
managers AS (
    SELECT Regional_Manager, (row_number() OVER (ORDER BY Regional_Manager) - 1)::INT AS Regional_Manager_ID
    FROM (SELECT DISTINCT Regional_Manager FROM valid WHERE Regional_Manager IS NOT NULL)
),
numbers AS (
    SELECT v.*,
        CASE WHEN Postal_Code IS NULL THEN 0.0
             WHEN regexp_full_match(Postal_Code, '[+-]?[0-9]+(\.[0-9]+)?') THEN trunc(TRY_CAST(Postal_Code AS DOUBLE)) END AS postal_num,
        CASE WHEN regexp_full_match(Unit_Price_EUR, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(Unit_Price_EUR AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(Quantity, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(Quantity AS DOUBLE) END AS qty,
        CASE Discount_Code WHEN 'BLACKFRIDAY' THEN 0.20::DOUBLE WHEN 'SUMMER10' THEN 0.10::DOUBLE
                           WHEN 'WELCOME5' THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END AS rate
    FROM valid v
),
priced AS (
    SELECT *, round_even(price * (1.0::DOUBLE - rate) * qty * 100.0, 0) / 100.0 AS net_total
    FROM numbers
),
taxed AS (
    SELECT *, round_even(net_total * 0.19::DOUBLE * 100.0, 0) / 100.0 AS vat FROM priced
),
silver AS (
    SELECT
        t.Transaction_ID, t.Sale_Date AS "Date", t.Customer_Ref, t.Product_SKU, t.Store_Code, t.Shipping_ID,
        t.City, t.State, t.Ingested_At,
        CASE WHEN postal_num BETWEEN 1000 AND 99999 THEN lpad(CAST(CAST(postal_num AS BIGINT) AS VARCHAR), 5, '0')
             ELSE 'INVALID' END AS Postal_Code_Clean,
        rate AS Discount_Rate, price AS Unit_Price_EUR, qty AS Quantity, 0.19::DOUBLE AS Tax_Rate_MwSt,
        price * (1.0::DOUBLE - rate) AS Net_Price_EUR, net_total AS Net_Total_Calc, vat AS VAT_Amount,
        round_even((net_total + vat) * 100.0, 0) / 100.0 AS Gross_Total_Calc,
        round_even((net_total + vat) * 100.0, 0) / 100.0 AS Revenue_EUR,
        'EUR' AS Currency_Normalised, 1.0::DOUBLE AS FX_Rate_Applied,
        coalesce(t.Channel, m.m_channel) AS Channel,
        coalesce(t.Payment_Method, m.m_payment) AS Payment_Method,
        coalesce(t.Lead_Source, m.m_lead) AS Lead_Source,
        coalesce(CASE WHEN regexp_full_match(Return_Status, '[+-]?[0-9]+(\.[0-9]+)?')
                      THEN TRY_CAST(trunc(TRY_CAST(Return_Status AS DOUBLE)) AS INT) END, 0) AS Return_Status,
        coalesce(lower(regexp_replace(Is_Wholesale, '^\s+|\s+$', '', 'g')) = 'true', false) AS Is_Wholesale,
        CASE WHEN t.State = 'NRW' THEN 'Nordrhein-Westfalen' ELSE t.State END AS State_Full,
        coalesce(g.Regional_Manager_ID, -1) AS Regional_Manager_ID,
        '[REDACTED-GDPR]' AS Internal_Note_GDPR,
        CASE WHEN regexp_full_match(Customer_Feedback, '[+-]?[0-9]+') THEN TRY_CAST(Customer_Feedback AS INT) END AS Customer_Feedback,
        CASE WHEN regexp_full_match(Processing_Time_Days, '[+-]?[0-9]+') THEN TRY_CAST(Processing_Time_Days AS INT) END AS Processing_Time_Days
    FROM taxed t CROSS JOIN modes m LEFT JOIN managers g ON t.Regional_Manager = g.Regional_Manager
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY "Date", Ingested_At, Transaction_ID NULLS LAST) AS silver_pos FROM silver
),
first_customer AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Customer_Ref ORDER BY silver_pos) AS k FROM ordered) WHERE k = 1
),
dim_customers AS (
    SELECT Customer_Ref, City, State_Full, row_number() OVER (ORDER BY silver_pos)::INT AS Customer_Key FROM first_customer
),
first_product AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Product_SKU ORDER BY silver_pos) AS k FROM ordered) WHERE k = 1
),
dim_products AS (
    SELECT Product_SKU, row_number() OVER (ORDER BY silver_pos)::INT AS Product_Key FROM first_product
),
first_store AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Store_Code ORDER BY silver_pos) AS k FROM ordered) WHERE k = 1
),
dim_stores AS (
    SELECT Store_Code, City, State_Full, row_number() OVER (ORDER BY silver_pos)::INT AS Store_Key FROM first_store
),
first_shipment AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Shipping_ID ORDER BY silver_pos) AS k FROM ordered) WHERE k = 1
),
dim_logistics AS (
    SELECT Shipping_ID, Processing_Time_Days, Channel, coalesce(Processing_Time_Days >= 9, false) AS Is_Delayed,
           row_number() OVER (ORDER BY silver_pos)::INT AS Logistics_Key
    FROM first_shipment
),
dim_date AS (
    SELECT "Date", year("Date")::INT AS "Year", quarter("Date")::INT AS Quarter, month("Date")::INT AS "Month",
           monthname("Date") AS Month_Name, weekofyear("Date")::INT AS Week, dayname("Date") AS Day_of_Week,
           isodow("Date") >= 6 AS Is_Weekend, row_number() OVER (ORDER BY "Date")::INT AS Date_Key
    FROM (SELECT DISTINCT "Date" FROM silver)
),
fact AS (
    SELECT s.Transaction_ID, d.Date_Key, c.Customer_Key, p.Product_Key, st.Store_Key, l.Logistics_Key,
           s.Quantity, s.Unit_Price_EUR, s.Net_Price_EUR, s.Net_Total_Calc, s.VAT_Amount, s.Gross_Total_Calc,
           s.Revenue_EUR, s.Discount_Rate, s.Tax_Rate_MwSt, s.Return_Status, s.Is_Wholesale, s.Customer_Feedback,
           s.Payment_Method, s.Lead_Source, s.Channel, s.Postal_Code_Clean, s.Processing_Time_Days
    FROM silver s
    LEFT JOIN dim_date d ON s."Date" = d."Date"
    LEFT JOIN dim_customers c ON s.Customer_Ref IS NOT DISTINCT FROM c.Customer_Ref
    LEFT JOIN dim_products p ON s.Product_SKU IS NOT DISTINCT FROM p.Product_SKU
    LEFT JOIN dim_stores st ON s.Store_Code IS NOT DISTINCT FROM st.Store_Code
    LEFT JOIN dim_logistics l ON s.Shipping_ID IS NOT DISTINCT FROM l.Shipping_ID
),
inventory AS (
    SELECT Product_Key, Date_Key, Units_Sold,
        avg(Units_Sold) OVER (PARTITION BY Product_Key ORDER BY Date_Key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS MA_7d,
        avg(Units_Sold) OVER (PARTITION BY Product_Key ORDER BY Date_Key ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS MA_30d
    FROM (SELECT Product_Key, Date_Key, coalesce(sum(Quantity), 0.0)::DOUBLE AS Units_Sold FROM fact GROUP BY 1, 2)
),
p90 AS (
    SELECT quantile_cont(Processing_Time_Days, 0.9) AS P90_Days, count(Processing_Time_Days) AS Non_Null_Rows FROM fact
)
