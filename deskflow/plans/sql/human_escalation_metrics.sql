-- Conversations whose first human assignment is under their own inbox.
SELECT
    m.instance, m.account_id, m.account_name, m.timezone, m.inbox_id, m.inbox_name, m.team_name,
    m.conversation_id, m.display_id, m.current_status, m.resolution_level, m.created_at_utc,
    f.first_human_assignee_id, f.first_human_assignee_name, f.first_human_assigned_at_utc,
    m.first_human_reply_created_at_utc,
    date_diff('second', f.first_human_assigned_at_utc, m.first_human_reply_created_at_utc) / 60.0::DOUBLE AS human_wait_until_first_reply_minutes,
    date_diff('second', m.created_at_utc, f.first_human_assigned_at_utc) / 60.0::DOUBLE AS minutes_until_human_assignment,
    m.resolution_time_minutes, m.queue_minutes, m.human_service_minutes, m.ai_service_minutes,
    m.was_reopened, m.has_data_quality_issue,
    m.first_human_reply_created_at_utc IS NOT NULL AS has_first_human_reply,
    date_diff('second', f.first_human_assigned_at_utc, m.first_human_reply_created_at_utc) < 0 AS has_human_reply_before_assignment
FROM service_time_metrics m
JOIN first_human_assignment f
  ON m.instance = f.instance AND m.account_id = f.account_id
 AND m.inbox_id = f.inbox_id AND m.conversation_id = f.conversation_id
