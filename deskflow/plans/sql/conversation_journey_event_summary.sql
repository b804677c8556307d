-- Milestones, counts and minutes per state for each conversation and inbox (seconds summed, then / 60).
SELECT
    instance, account_id, inbox_id, conversation_id,
    min(interval_start_at_utc) FILTER (WHERE event_type = 'conversation_created') AS created_at_utc,
    min(interval_start_at_utc) FILTER (WHERE event_type = 'conversation_resolved') AS first_resolved_at_utc,
    max(interval_start_at_utc) FILTER (WHERE event_type = 'conversation_resolved') AS last_resolved_at_utc,
    CAST(count(*) FILTER (WHERE event_type = 'conversation_opened') AS BIGINT) AS reopened_count,
    CAST(count(*) FILTER (WHERE event_type = 'conversation_resolved') AS BIGINT) AS resolved_event_count,
    sum(coalesce(date_diff('second', interval_start_at_utc, interval_end_at_utc), 0))
        FILTER (WHERE interval_state IN ('queue', 'ai_service', 'human_service', 'unknown_assignee_service')) / 60.0::DOUBLE AS active_journey_minutes,
    sum(coalesce(date_diff('second', interval_start_at_utc, interval_end_at_utc), 0))
        FILTER (WHERE interval_state = 'queue') / 60.0::DOUBLE AS queue_minutes,
    sum(coalesce(date_diff('second', interval_start_at_utc, interval_end_at_utc), 0))
        FILTER (WHERE interval_state IN ('ai_service', 'human_service', 'unknown_assignee_service')) / 60.0::DOUBLE AS service_minutes,
    sum(coalesce(date_diff('second', interval_start_at_utc, interval_end_at_utc), 0))
        FILTER (WHERE interval_state = 'ai_service') / 60.0::DOUBLE AS ai_service_minutes,
    sum(coalesce(date_diff('second', interval_start_at_utc, interval_end_at_utc), 0))
        FILTER (WHERE interval_state = 'human_service') / 60.0::DOUBLE AS human_service_minutes,
    sum(coalesce(date_diff('second', interval_start_at_utc, interval_end_at_utc), 0))
        FILTER (WHERE interval_state = 'unknown_assignee_service') / 60.0::DOUBLE AS unknown_service_minutes,
    date_diff('second',
        min(interval_start_at_utc) FILTER (WHERE event_type = 'conversation_created'),
        min(interval_start_at_utc) FILTER (WHERE event_type = 'conversation_resolved')) / 60.0::DOUBLE AS minutes_until_first_resolution,
    date_diff('second',
        min(interval_start_at_utc) FILTER (WHERE event_type = 'conversation_created'),
        max(interval_start_at_utc) FILTER (WHERE event_type = 'conversation_resolved')) / 60.0::DOUBLE AS minutes_until_last_resolution
FROM conversation_journey_intervals
GROUP BY instance, account_id, inbox_id, conversation_id
