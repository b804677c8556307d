-- Events in conversation order with position and the next event's time and type.
SELECT
    event_id, instance, account_id, inbox_id, conversation_id, event_type, user_id,
    created_at_utc AS event_at_utc,
    row_number() OVER w AS event_sequence,
    lead(created_at_utc) OVER w AS next_event_at_utc,
    lead(event_type) OVER w AS next_event_type
FROM stg_conversation_events
WINDOW w AS (
    PARTITION BY instance, account_id, conversation_id
    ORDER BY created_at_utc ASC NULLS LAST, event_id ASC NULLS LAST, event_type ASC NULLS LAST,
             user_id ASC NULLS LAST, inbox_id ASC NULLS LAST
)
