-- Where two versions of a reference share the latest Updated_At, either is correct.
SELECT * EXCLUDE (k)
FROM (SELECT *, row_number() OVER (PARTITION BY Customer_Ref ORDER BY Updated_At DESC) AS k,
             count(*) OVER (PARTITION BY Customer_Ref) AS Versions
      FROM crm_customers)
WHERE k = 1
