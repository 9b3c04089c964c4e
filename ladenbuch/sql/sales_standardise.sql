SELECT Transaction_ID, Channel, Payment_Method, Lead_Source, Return_Status, Is_Wholesale, State_Full,
       Regional_Manager_ID, Internal_Note_GDPR, Customer_Feedback, Processing_Time_Days
FROM silver
