-- The per-conversation fact table.
SELECT
    instance, account_id, account_name, timezone, inbox_id, inbox_name, team_name,
    conversation_id, display_id, current_status, resolution_level,
    created_at_utc, first_resolved_at_utc, last_resolved_at_utc,
    first_reply_created_at_utc, first_human_reply_created_at_utc,
    has_events, has_created_event, has_resolution_event,
    current_status = 'resolved' OR has_resolution_event AS is_resolved,
    reopened_count > 0 AS was_reopened,
    reopened_count, resolved_event_count,
    minutes_until_last_resolution AS resolution_time_minutes,
    minutes_until_first_resolution AS first_resolution_time_minutes,
    queue_minutes, service_minutes, ai_service_minutes, human_service_minutes, unknown_service_minutes,
    minutes_until_first_reply AS first_reply_time_minutes,
    minutes_until_first_human_reply AS first_human_reply_time_minutes,
    NOT has_events OR NOT has_created_event
        OR (current_status = 'resolved' AND NOT has_resolution_event)
        OR unknown_service_minutes > 0 AS has_data_quality_issue
FROM conversation_journey_summary
