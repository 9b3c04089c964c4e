SELECT * FROM (
    WITH contents AS (SELECT *, count(*) AS m FROM sales_master GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY Transaction_ID ORDER BY "Date" DESC NULLS FIRST, Ingested_At DESC) AS rk
        FROM contents
    ),
    labelled AS (
        SELECT *,
            CASE WHEN rk > 1 THEN 'superseded_id'
                 WHEN NOT coalesce(regexp_full_match("Date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                   AND year(try_strptime("Date", '%Y-%m-%d')) BETWEEN 1678 AND 2261, false)
                 THEN 'invalid_date' END AS Reject_Reason
        FROM ranked
    )
    SELECT * EXCLUDE (m, rk, Reject_Reason, copy), 'duplicate_row' AS Reject_Reason
    FROM (SELECT *, unnest(range(m - 1)) AS copy FROM labelled)
    UNION ALL
    SELECT * EXCLUDE (m, rk) FROM labelled WHERE Reject_Reason IS NOT NULL
)
