-- First human agents ranked by longest rounded average wait.
SELECT
    instance, agent_user_id, agent_name, escalated_conversations, escalated_conversations_with_human_reply,
    round(avg_human_wait_until_first_reply_minutes * 100) / 100 + 0.0 AS avg_human_wait_until_first_reply_minutes,
    round(median_human_wait_until_first_reply_minutes * 100) / 100 + 0.0 AS median_human_wait_until_first_reply_minutes,
    round(avg_minutes_until_human_assignment * 100) / 100 + 0.0 AS avg_minutes_until_human_assignment,
    conversations_with_quality_issue
FROM human_escalation_by_agent
ORDER BY 6 DESC NULLS LAST, instance ASC NULLS LAST, agent_user_id ASC NULLS LAST, agent_name ASC NULLS LAST
