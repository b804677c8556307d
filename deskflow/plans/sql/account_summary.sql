-- The account ranking's columns in name order.
SELECT account_name, conversations, resolved_conversations, avg_resolution_time_minutes, avg_queue_minutes,
       avg_ai_service_minutes, avg_human_service_minutes, conversations_with_quality_issue
FROM report_account_ranking
ORDER BY account_name ASC NULLS LAST, conversations DESC
