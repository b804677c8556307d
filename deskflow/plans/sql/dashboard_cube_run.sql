-- The service measures for every subset of the dashboard's filters and every combination of their values.
WITH monthly AS (
    SELECT *, CAST(date_trunc('month', created_at_utc) AS DATE) AS created_month
    FROM service_time_metrics
)
SELECT
    instance, account_id,
    concat_ws(',',
        CASE WHEN grouping(inbox_id) = 0 THEN 'inbox_id' END,
        CASE WHEN grouping(team_name) = 0 THEN 'team_name' END,
        CASE WHEN grouping(resolution_level) = 0 THEN 'resolution_level' END,
        CASE WHEN grouping(created_month) = 0 THEN 'created_month' END) AS filters,
    inbox_id, team_name, resolution_level, created_month,
    count(*) AS conversations,
    count(*) FILTER (WHERE is_resolved) AS resolved_conversations,
    count(*) FILTER (WHERE was_reopened) AS reopened_conversations,
    avg(resolution_time_minutes) AS avg_resolution_time_minutes,
    quantile_cont(resolution_time_minutes, 0.5) AS median_resolution_time_minutes,
    avg(queue_minutes) AS avg_queue_minutes,
    avg(service_minutes) AS avg_service_minutes,
    avg(ai_service_minutes) AS avg_ai_service_minutes,
    avg(human_service_minutes) AS avg_human_service_minutes,
    avg(first_reply_time_minutes) AS avg_first_reply_time_minutes,
    avg(first_human_reply_time_minutes) AS avg_first_human_reply_time_minutes,
    count(*) FILTER (WHERE has_data_quality_issue) AS conversations_with_quality_issue
FROM monthly
GROUP BY instance, account_id, CUBE (inbox_id, team_name, resolution_level, created_month)
