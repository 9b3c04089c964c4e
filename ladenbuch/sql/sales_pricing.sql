SELECT Transaction_ID, Postal_Code_Clean, Discount_Rate, Unit_Price_EUR, Quantity, Tax_Rate_MwSt, Net_Price_EUR,
       Net_Total_Calc, VAT_Amount, Gross_Total_Calc, Revenue_EUR, Currency_Normalised, FX_Rate_Applied
FROM silver
