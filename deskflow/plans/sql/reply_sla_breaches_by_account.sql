-- First replies over 5 minutes and first human replies over 60 minutes, by account and UTC creation date.
SELECT account_id, account_name, CAST(created_at_utc AS DATE) AS created_date,
    count(*) AS conversations,
    count(first_reply_time_minutes) AS with_first_reply,
    count(*) FILTER (WHERE first_reply_time_minutes > 5) AS first_reply_breaches,
    count(first_human_reply_time_minutes) AS with_first_human_reply,
    count(*) FILTER (WHERE first_human_reply_time_minutes > 60) AS first_human_reply_breaches,
    CASE WHEN count(first_reply_time_minutes) > 0
         THEN (count(*) FILTER (WHERE first_reply_time_minutes > 5))::DOUBLE / count(first_reply_time_minutes) END AS first_reply_breach_share,
    CASE WHEN count(first_human_reply_time_minutes) > 0
         THEN (count(*) FILTER (WHERE first_human_reply_time_minutes > 60))::DOUBLE / count(first_human_reply_time_minutes) END AS first_human_reply_breach_share
FROM service_time_metrics
GROUP BY account_id, account_name, CAST(created_at_utc AS DATE)
