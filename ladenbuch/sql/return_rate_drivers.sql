, sales AS (
    SELECT (Return_Status = 1)::INT AS returned,
           [{'i': 1, 't': 'Product_SKU', 'v': Product_SKU}, {'i': 2, 't': 'Store_Code', 'v': Store_Code},
            {'i': 3, 't': 'State_Full', 'v': State_Full}, {'i': 4, 't': 'Channel', 'v': Channel},
            {'i': 5, 't': 'Payment_Method', 'v': Payment_Method}, {'i': 6, 't': 'Lead_Source', 'v': Lead_Source},
            {'i': 7, 't': 'Is_Wholesale', 'v': Is_Wholesale::VARCHAR},
            {'i': 8, 't': 'Customer_Feedback', 'v': Customer_Feedback::VARCHAR}] AS traits
    FROM silver
),
one AS (SELECT returned, traits, unnest(traits) AS a FROM sales),
two AS (SELECT returned, a, unnest(traits) AS b FROM one),
parts AS (
    SELECT returned, a.t AS Trait_1, a.v AS Value_1, NULL AS Trait_2, NULL AS Value_2 FROM one
    UNION ALL SELECT returned, a.t, a.v, b.t, b.v FROM two WHERE a.i < b.i
),
totals AS (SELECT count(*)::DOUBLE AS n, sum(returned)::DOUBLE AS r FROM sales),
counted AS (SELECT Trait_1, Value_1, Trait_2, Value_2, count(*) AS Sales, sum(returned)::BIGINT AS Returns FROM parts GROUP BY ALL)
SELECT c.*, (Returns * n - Sales * r) / n AS Excess_Returns,
       CASE WHEN r > 0 AND r < n THEN (Returns * n - Sales * r) / n / sqrt(Sales * (r / n) * (1 - r / n)) END AS Z_Score
FROM counted c, totals
