-- Amounts round half away from zero from the shortest decimal text of each value; out-of-range values become NULL.
SELECT Transaction_ID, Date_Key, Customer_Key, Product_Key, Store_Key, Logistics_Key,
       TRY_CAST(trunc(Quantity) AS SMALLINT) AS Quantity,
       TRY_CAST(round(CAST(CAST(Unit_Price_EUR AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) AS Unit_Price_EUR,
       TRY_CAST(round(CAST(CAST(Net_Price_EUR AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) AS Net_Price_EUR,
       TRY_CAST(round(CAST(CAST(Net_Total_Calc AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(12,2)) AS Net_Total_Calc,
       TRY_CAST(round(CAST(CAST(VAT_Amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(10,2)) AS VAT_Amount,
       TRY_CAST(round(CAST(CAST(Gross_Total_Calc AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(12,2)) AS Gross_Total_Calc,
       TRY_CAST(round(CAST(CAST(Revenue_EUR AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(12,2)) AS Revenue_EUR,
       coalesce(TRY_CAST(Discount_Rate AS DECIMAL(5,4)), 0) AS Discount_Rate,
       coalesce(TRY_CAST(Tax_Rate_MwSt AS DECIMAL(4,4)), 0.19) AS Tax_Rate_MwSt,
       coalesce(TRY_CAST(Return_Status AS TINYINT), 0) AS Return_Status, coalesce(Is_Wholesale, false) AS Is_Wholesale,
       TRY_CAST(Customer_Feedback AS TINYINT) AS Customer_Feedback, Payment_Method, Lead_Source, Channel, Postal_Code_Clean,
       TRY_CAST(Processing_Time_Days AS TINYINT) AS Processing_Time_Days
FROM fact
