-- One classified interval per timeline event and matching conversation and account rows.
SELECT
    t.instance, t.account_id, a.account_name, a.timezone, t.inbox_id, c.inbox_name, c.team_name,
    t.conversation_id, c.display_id, c.status AS current_status, c.resolution_level,
    t.event_id, t.event_sequence, t.event_type,
    t.event_at_utc AS interval_start_at_utc,
    t.next_event_at_utc AS interval_end_at_utc,
    date_diff('second', t.event_at_utc, t.next_event_at_utc) / 60.0::DOUBLE AS interval_minutes,
    t.user_id AS assigned_user_id,
    d.agent_name AS assigned_agent_name,
    d.agent_role AS assigned_agent_role,
    d.is_ai_agent,
    CASE
        WHEN t.next_event_at_utc IS NULL THEN 'terminal'
        WHEN t.event_type = 'conversation_resolved' THEN 'resolved'
        WHEN t.user_id IS NULL THEN 'queue'
        WHEN coalesce(d.is_ai_agent, false) THEN 'ai_service'
        WHEN d.user_id IS NOT NULL THEN 'human_service'
        ELSE 'unknown_assignee_service'
    END AS interval_state
FROM conversation_event_timeline t
LEFT JOIN stg_conversations c
    ON t.instance = c.instance AND t.account_id = c.account_id AND t.conversation_id = c.conversation_id
LEFT JOIN stg_accounts a
    ON t.instance = a.instance AND t.account_id = a.account_id
LEFT JOIN dim_agents_by_user d
    ON t.instance = d.instance AND t.user_id = d.user_id
