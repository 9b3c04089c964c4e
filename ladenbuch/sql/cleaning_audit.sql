SELECT 'raw_rows' AS metric, (SELECT count(*) FROM sales_master)::DOUBLE AS value
UNION ALL SELECT 'full_duplicates_removed',
    ((SELECT count(*) FROM sales_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_master)))::DOUBLE
UNION ALL SELECT 'id_duplicates_removed',
    ((SELECT count(*) FROM (SELECT DISTINCT * FROM sales_master)) - (SELECT count(*) FROM parsed))::DOUBLE
UNION ALL SELECT 'invalid_dates_removed', ((SELECT count(*) FROM parsed) - (SELECT count(*) FROM valid))::DOUBLE
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM silver)::DOUBLE
UNION ALL SELECT 'invalid_postal_codes', (SELECT count(*) FROM silver WHERE Postal_Code_Clean = 'INVALID')::DOUBLE
UNION ALL SELECT 'invalid_discount_codes',
    (SELECT count(*) FROM valid WHERE Discount_Code IS NOT NULL
        AND Discount_Code NOT IN ('BLACKFRIDAY', 'WELCOME5', 'SUMMER10'))::DOUBLE
UNION ALL SELECT 'null_revenue_rows', (SELECT count(*) FROM silver WHERE Revenue_EUR IS NULL)::DOUBLE
UNION ALL SELECT 'retention_pct',
    round_even(100.0 * (SELECT count(*) FROM silver) / (SELECT count(*) FROM sales_master) * 100.0, 0) / 100.0
