-- Accounts ranked by slowest rounded average resolution.
SELECT
    account_name, conversations, resolved_conversations,
    round(avg_resolution_time_minutes * 100) / 100 + 0.0 AS avg_resolution_time_minutes,
    round(avg_queue_minutes * 100) / 100 + 0.0 AS avg_queue_minutes,
    round(avg_ai_service_minutes * 100) / 100 + 0.0 AS avg_ai_service_minutes,
    round(avg_human_service_minutes * 100) / 100 + 0.0 AS avg_human_service_minutes,
    conversations_with_quality_issue
FROM service_time_by_account
ORDER BY 4 DESC NULLS LAST, account_name ASC NULLS LAST, conversations DESC
