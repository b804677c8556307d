-- Daily service-time trend per account by the UTC creation date.
SELECT account_id, account_name, CAST(created_at_utc AS DATE) AS created_date,
    count(*) AS conversations,
    count(*) FILTER (WHERE is_resolved) AS resolved_conversations,
    (CAST(sum(CAST(round(resolution_time_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(resolution_time_minutes) AS DOUBLE) / 60.0) AS avg_resolution_time_minutes,
    (CAST(sum(CAST(round(queue_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(queue_minutes) AS DOUBLE) / 60.0) AS avg_queue_minutes,
    (CAST(sum(CAST(round(ai_service_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(ai_service_minutes) AS DOUBLE) / 60.0) AS avg_ai_service_minutes,
    (CAST(sum(CAST(round(human_service_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(human_service_minutes) AS DOUBLE) / 60.0) AS avg_human_service_minutes,
    count(*) FILTER (WHERE has_data_quality_issue) AS conversations_with_quality_issue
FROM service_time_metrics
GROUP BY account_id, account_name, CAST(created_at_utc AS DATE)
