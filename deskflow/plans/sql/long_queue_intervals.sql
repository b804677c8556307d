-- Queue intervals longer than 30 minutes.
SELECT instance, account_id, inbox_id, conversation_id, event_id, interval_start_at_utc, interval_end_at_utc, interval_minutes
FROM conversation_journey_intervals
WHERE interval_state = 'queue' AND interval_minutes > 30
