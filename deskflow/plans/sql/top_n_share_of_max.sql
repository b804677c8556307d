-- Bar lengths for the first 10 accounts of the ranking with a value.
WITH kept AS (
    SELECT row_number() OVER () AS position, account_name AS label, avg_resolution_time_minutes AS value
    FROM (
        SELECT * FROM report_account_ranking WHERE avg_resolution_time_minutes IS NOT NULL
        ORDER BY avg_resolution_time_minutes DESC NULLS LAST, account_name ASC NULLS LAST, conversations DESC
        LIMIT 10
    )
)
SELECT CAST(position AS INTEGER) AS position, label, value,
    CAST(greatest(2, trunc(value / (SELECT CASE WHEN max(value) = 0 THEN 1.0 ELSE max(value) END FROM kept) * 100)) AS INTEGER) AS share_percent
FROM kept
ORDER BY position
