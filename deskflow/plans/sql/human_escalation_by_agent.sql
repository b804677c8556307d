-- Escalation rollup by first human agent.
SELECT
    instance, first_human_assignee_id AS agent_user_id, first_human_assignee_name AS agent_name,
    count(*) AS escalated_conversations,
    count(*) FILTER (WHERE has_first_human_reply) AS escalated_conversations_with_human_reply,
    (CAST(sum(CAST(round(human_wait_until_first_reply_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(human_wait_until_first_reply_minutes) AS DOUBLE) / 60.0) AS avg_human_wait_until_first_reply_minutes,
    quantile_cont(human_wait_until_first_reply_minutes, 0.5) AS median_human_wait_until_first_reply_minutes,
    (CAST(sum(CAST(round(minutes_until_human_assignment * 60) AS BIGINT)) AS DOUBLE) / CAST(count(minutes_until_human_assignment) AS DOUBLE) / 60.0) AS avg_minutes_until_human_assignment,
    (CAST(sum(CAST(round(human_service_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(human_service_minutes) AS DOUBLE) / 60.0) AS avg_human_service_minutes,
    (CAST(sum(CAST(round(resolution_time_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(resolution_time_minutes) AS DOUBLE) / 60.0) AS avg_resolution_time_minutes,
    count(*) FILTER (WHERE has_human_reply_before_assignment) AS conversations_with_reply_before_assignment,
    count(*) FILTER (WHERE has_data_quality_issue) AS conversations_with_quality_issue
FROM human_escalation_metrics
GROUP BY instance, first_human_assignee_id, first_human_assignee_name
