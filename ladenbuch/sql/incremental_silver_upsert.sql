SELECT Transaction_ID, "Date", Customer_Ref, Product_SKU, Store_Code, Shipping_ID, Ingested_At, Postal_Code_Clean, Discount_Rate, Quantity, Revenue_EUR, Channel, Payment_Method, Lead_Source, Return_Status, Is_Wholesale, Customer_Feedback, Processing_Time_Days
FROM silver
