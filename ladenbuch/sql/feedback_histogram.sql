SELECT Customer_Feedback, count(*) AS Sales FROM fact GROUP BY 1
