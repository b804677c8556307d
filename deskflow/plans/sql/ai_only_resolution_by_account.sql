-- Resolved conversations handled by AI alone against those reaching a human, per account.
SELECT account_id, account_name,
    count(*) FILTER (WHERE is_resolved) AS resolved_conversations,
    count(*) FILTER (WHERE is_resolved AND ai_service_minutes > 0 AND human_service_minutes = 0) AS ai_only_resolved,
    count(*) FILTER (WHERE is_resolved AND human_service_minutes > 0) AS human_resolved,
    CASE WHEN count(*) FILTER (WHERE is_resolved) > 0
         THEN (count(*) FILTER (WHERE is_resolved AND ai_service_minutes > 0 AND human_service_minutes = 0))::DOUBLE
              / count(*) FILTER (WHERE is_resolved) END AS ai_only_share
FROM service_time_metrics
GROUP BY account_id, account_name
