-- Daily event-quality counts by UTC event date.
SELECT CAST(e.created_at_utc AS DATE) AS event_date,
    count(*) AS events,
    count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM stg_conversations c
        WHERE c.instance = e.instance AND c.account_id = e.account_id AND c.conversation_id = e.conversation_id)) AS orphan_events,
    count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN (
        'conversation_created', 'conversation_assignment_changed', 'conversation_resolved', 'conversation_opened')) AS unknown_type_events,
    count(*) FILTER (WHERE user_id IS NULL) AS unassigned_events,
    count(*) FILTER (WHERE updated_at_utc > created_at_utc + INTERVAL 1 HOUR) AS late_events
FROM stg_conversation_events e
GROUP BY CAST(e.created_at_utc AS DATE)
