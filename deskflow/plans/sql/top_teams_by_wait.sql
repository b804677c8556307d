-- The 20 teams with the longest average wait after escalation.
SELECT account_name, team_name, escalated_conversations, avg_human_wait_until_first_reply_minutes,
       avg_minutes_until_human_assignment, avg_resolution_time_minutes
FROM report_human_wait_by_team
ORDER BY avg_human_wait_until_first_reply_minutes DESC NULLS LAST, account_name ASC NULLS LAST, team_name ASC NULLS LAST
LIMIT 20
