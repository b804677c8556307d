-- The nine journey checks in long form.
SELECT 'conversation_event_timeline' AS dataset, 'rows' AS check_name, (SELECT count(*) FROM conversation_event_timeline) AS check_value
UNION ALL SELECT 'conversation_journey_intervals', 'negative_intervals',
    (SELECT count(*) FROM conversation_journey_intervals WHERE interval_minutes < 0)
UNION ALL SELECT 'conversation_journey_intervals', 'terminal_intervals',
    (SELECT count(*) FROM conversation_journey_intervals WHERE interval_state = 'terminal')
UNION ALL SELECT 'conversation_journey_intervals', 'unknown_assignee_service_intervals',
    (SELECT count(*) FROM conversation_journey_intervals WHERE interval_state = 'unknown_assignee_service')
UNION ALL SELECT 'conversation_journey_summary', 'rows', (SELECT count(*) FROM conversation_journey_summary)
UNION ALL SELECT 'conversation_journey_summary', 'conversations_without_events',
    (SELECT count(*) FROM conversation_journey_summary WHERE NOT has_events)
UNION ALL SELECT 'conversation_journey_summary', 'conversations_without_created_event',
    (SELECT count(*) FROM conversation_journey_summary WHERE NOT has_created_event)
UNION ALL SELECT 'conversation_journey_summary', 'conversations_without_resolution_event',
    (SELECT count(*) FROM conversation_journey_summary WHERE NOT has_resolution_event)
UNION ALL SELECT 'conversation_journey_summary', 'conversations_without_created_at_fallback',
    (SELECT count(*) FROM conversation_journey_summary WHERE conversation_created_at_utc IS NULL AND event_created_at_utc IS NULL)
