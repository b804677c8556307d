-- Conversations whose last event left them waiting without an agent, per tenant and inbox.
WITH events AS (
    SELECT *, user_id IS NULL AND event_type IS DISTINCT FROM 'conversation_resolved' AS is_waiting
    FROM conversation_event_timeline
    WHERE event_at_utc IS NOT NULL
),
served AS (
    SELECT instance, account_id, conversation_id, max(event_sequence) AS served_sequence
    FROM events
    WHERE NOT is_waiting
    GROUP BY instance, account_id, conversation_id
),
waiting AS (
    SELECT e.instance, e.account_id, e.conversation_id,
        min(e.event_at_utc) AS since, arg_max(e.inbox_id, e.event_sequence) AS inbox_id
    FROM events e
    LEFT JOIN served s USING (instance, account_id, conversation_id)
    WHERE e.event_sequence > coalesce(s.served_sequence, 0)
    GROUP BY e.instance, e.account_id, e.conversation_id
)
SELECT instance, account_id, inbox_id, count(*) AS waiting_conversations, min(since) AS oldest_waiting_since_at_utc
FROM waiting
GROUP BY instance, account_id, inbox_id
