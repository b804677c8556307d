-- Exact interpolated p50 and p90 of resolution and first-reply times per account.
SELECT account_id, account_name,
    quantile_cont(resolution_time_minutes, 0.5) AS p50_resolution_time_minutes,
    quantile_cont(resolution_time_minutes, 0.9) AS p90_resolution_time_minutes,
    quantile_cont(first_reply_time_minutes, 0.5) AS p50_first_reply_time_minutes,
    quantile_cont(first_reply_time_minutes, 0.9) AS p90_first_reply_time_minutes
FROM service_time_metrics
GROUP BY account_id, account_name
