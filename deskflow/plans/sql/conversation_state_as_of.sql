-- Each conversation's latest interval starting at or before 2025-04-01 00:00:00.
SELECT instance, account_id, conversation_id, inbox_id, interval_state, assigned_user_id,
    interval_start_at_utc AS state_since_at_utc,
    date_diff('second', interval_start_at_utc, TIMESTAMP '2025-04-01 00:00:00') / 60.0::DOUBLE AS minutes_in_state
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY instance, account_id, conversation_id ORDER BY event_sequence DESC) AS rn
    FROM conversation_journey_intervals
    WHERE interval_start_at_utc <= TIMESTAMP '2025-04-01 00:00:00'
) WHERE rn = 1
