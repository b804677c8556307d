-- Teams ranked by longest rounded average wait after escalation.
SELECT
    account_name, team_name, escalated_conversations,
    round(avg_human_wait_until_first_reply_minutes * 100) / 100 + 0.0 AS avg_human_wait_until_first_reply_minutes,
    round(median_human_wait_until_first_reply_minutes * 100) / 100 + 0.0 AS median_human_wait_until_first_reply_minutes,
    round(avg_minutes_until_human_assignment * 100) / 100 + 0.0 AS avg_minutes_until_human_assignment,
    round(avg_resolution_time_minutes * 100) / 100 + 0.0 AS avg_resolution_time_minutes
FROM human_escalation_by_team
ORDER BY 4 DESC NULLS LAST, account_name ASC NULLS LAST, team_name ASC NULLS LAST
