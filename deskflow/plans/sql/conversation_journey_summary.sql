-- One journey row per staged conversation row, with creation fallback and zero-filled totals.
SELECT
    c.instance, c.account_id, a.account_name, a.timezone, c.inbox_id, c.inbox_name, c.team_name,
    c.conversation_id, c.display_id, c.status AS current_status, c.resolution_level,
    c.created_at_utc AS conversation_created_at_utc,
    e.created_at_utc AS event_created_at_utc,
    coalesce(e.created_at_utc, c.created_at_utc) AS created_at_utc,
    e.first_resolved_at_utc,
    e.last_resolved_at_utc,
    coalesce(e.reopened_count, 0) AS reopened_count,
    coalesce(e.resolved_event_count, 0) AS resolved_event_count,
    coalesce(e.active_journey_minutes, 0.0) AS active_journey_minutes,
    coalesce(e.queue_minutes, 0.0) AS queue_minutes,
    coalesce(e.service_minutes, 0.0) AS service_minutes,
    coalesce(e.ai_service_minutes, 0.0) AS ai_service_minutes,
    coalesce(e.human_service_minutes, 0.0) AS human_service_minutes,
    coalesce(e.unknown_service_minutes, 0.0) AS unknown_service_minutes,
    date_diff('second', coalesce(e.created_at_utc, c.created_at_utc), e.first_resolved_at_utc) / 60.0::DOUBLE AS minutes_until_first_resolution,
    date_diff('second', coalesce(e.created_at_utc, c.created_at_utc), e.last_resolved_at_utc) / 60.0::DOUBLE AS minutes_until_last_resolution,
    c.first_reply_created_at_utc,
    c.first_human_reply_created_at_utc,
    date_diff('second', c.created_at_utc, c.first_reply_created_at_utc) / 60.0::DOUBLE AS minutes_until_first_reply,
    date_diff('second', c.created_at_utc, c.first_human_reply_created_at_utc) / 60.0::DOUBLE AS minutes_until_first_human_reply,
    e.conversation_id IS NOT NULL AS has_events,
    e.created_at_utc IS NOT NULL AS has_created_event,
    e.first_resolved_at_utc IS NOT NULL AS has_resolution_event
FROM stg_conversations c
LEFT JOIN stg_accounts a ON c.instance = a.instance AND c.account_id = a.account_id
LEFT JOIN conversation_journey_event_summary e
    ON c.instance = e.instance AND c.account_id = e.account_id
   AND c.inbox_id = e.inbox_id AND c.conversation_id = e.conversation_id
