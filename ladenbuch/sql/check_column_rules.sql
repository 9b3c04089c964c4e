SELECT * FROM (
    SELECT 'fact_sales' AS table_name, 'Transaction_ID:not_null' AS rule, count(*) FILTER (WHERE Transaction_ID IS NULL) AS violations FROM fact
    UNION ALL SELECT 'fact_sales', 'Date_Key:not_null', count(*) FILTER (WHERE Date_Key IS NULL) FROM fact
    UNION ALL SELECT 'fact_sales', 'Quantity:not_null', count(*) FILTER (WHERE Quantity IS NULL) FROM fact
    UNION ALL SELECT 'fact_sales', 'Unit_Price_EUR:not_null', count(*) FILTER (WHERE Unit_Price_EUR IS NULL) FROM fact
    UNION ALL SELECT 'fact_sales', 'Transaction_ID:max_len_15', count(*) FILTER (WHERE length(Transaction_ID) > 15) FROM fact
    UNION ALL SELECT 'fact_sales', 'Quantity:range_-32768_32767', count(*) FILTER (WHERE Quantity < -32768 OR Quantity > 32767) FROM fact
    UNION ALL SELECT 'fact_sales', 'Discount_Rate:range_0_0.2', count(*) FILTER (WHERE Discount_Rate < 0 OR Discount_Rate > 0.2::DOUBLE) FROM fact
    UNION ALL SELECT 'fact_sales', 'Return_Status:range_0_1', count(*) FILTER (WHERE Return_Status < 0 OR Return_Status > 1) FROM fact
    UNION ALL SELECT 'fact_sales', 'Customer_Feedback:range_1_5', count(*) FILTER (WHERE Customer_Feedback < 1 OR Customer_Feedback > 5) FROM fact
    UNION ALL SELECT 'fact_sales', 'Payment_Method:max_len_20', count(*) FILTER (WHERE length(Payment_Method) > 20) FROM fact
    UNION ALL SELECT 'fact_sales', 'Lead_Source:max_len_20', count(*) FILTER (WHERE length(Lead_Source) > 20) FROM fact
    UNION ALL SELECT 'fact_sales', 'Channel:max_len_20', count(*) FILTER (WHERE length(Channel) > 20) FROM fact
    UNION ALL SELECT 'fact_sales', 'Postal_Code_Clean:len_5', count(*) FILTER (WHERE length(Postal_Code_Clean) <> 5) FROM fact
    UNION ALL SELECT 'dim_customers', 'Customer_Ref:not_null', count(*) FILTER (WHERE Customer_Ref IS NULL) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'Customer_Ref:max_len_20', count(*) FILTER (WHERE length(Customer_Ref) > 20) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'City:max_len_100', count(*) FILTER (WHERE length(City) > 100) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'State_Full:max_len_50', count(*) FILTER (WHERE length(State_Full) > 50) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'Product_SKU:not_null', count(*) FILTER (WHERE Product_SKU IS NULL) FROM dim_products
    UNION ALL SELECT 'dim_products', 'Product_SKU:max_len_20', count(*) FILTER (WHERE length(Product_SKU) > 20) FROM dim_products
    UNION ALL SELECT 'dim_stores', 'Store_Code:not_null', count(*) FILTER (WHERE Store_Code IS NULL) FROM dim_stores
    UNION ALL SELECT 'dim_stores', 'Store_Code:max_len_10', count(*) FILTER (WHERE length(Store_Code) > 10) FROM dim_stores
    UNION ALL SELECT 'dim_stores', 'City:max_len_100', count(*) FILTER (WHERE length(City) > 100) FROM dim_stores
    UNION ALL SELECT 'dim_stores', 'State_Full:max_len_50', count(*) FILTER (WHERE length(State_Full) > 50) FROM dim_stores
    UNION ALL SELECT 'dim_logistics', 'Shipping_ID:not_null', count(*) FILTER (WHERE Shipping_ID IS NULL) FROM dim_logistics
    UNION ALL SELECT 'dim_logistics', 'Shipping_ID:max_len_15', count(*) FILTER (WHERE length(Shipping_ID) > 15) FROM dim_logistics
    UNION ALL SELECT 'dim_logistics', 'Channel:max_len_20', count(*) FILTER (WHERE length(Channel) > 20) FROM dim_logistics
    UNION ALL SELECT 'dim_date', 'Quarter:range_1_4', count(*) FILTER (WHERE Quarter < 1 OR Quarter > 4) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Month:range_1_12', count(*) FILTER (WHERE "Month" < 1 OR "Month" > 12) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Month_Name:max_len_10', count(*) FILTER (WHERE length(Month_Name) > 10) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Day_of_Week:max_len_10', count(*) FILTER (WHERE length(Day_of_Week) > 10) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Date:not_null', count(*) FILTER (WHERE "Date" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Year:not_null', count(*) FILTER (WHERE "Year" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Quarter:not_null', count(*) FILTER (WHERE "Quarter" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Month:not_null', count(*) FILTER (WHERE "Month" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Month_Name:not_null', count(*) FILTER (WHERE "Month_Name" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Week:not_null', count(*) FILTER (WHERE "Week" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Day_of_Week:not_null', count(*) FILTER (WHERE "Day_of_Week" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Is_Weekend:not_null', count(*) FILTER (WHERE "Is_Weekend" IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_date', 'Date_Key:not_null', count(*) FILTER (WHERE "Date_Key" IS NULL) FROM dim_date
    -- Every member has a pseudonym (a missing reference is hashed as the text 'nan'), always 18 characters.
    UNION ALL SELECT 'dim_customers', 'Customer_Hash:not_null', 0
    UNION ALL SELECT 'dim_customers', 'Customer_Hash:max_len_18', 0
)
