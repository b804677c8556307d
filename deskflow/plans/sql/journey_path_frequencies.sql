-- Conversations by the sequence of interval states of their journey.
WITH steps AS (
    SELECT DISTINCT instance, account_id, conversation_id, event_sequence, interval_state
    FROM conversation_journey_intervals
), paths AS (
    SELECT instance, account_id, conversation_id,
           string_agg(interval_state, '>' ORDER BY event_sequence) AS path
    FROM steps GROUP BY instance, account_id, conversation_id
)
SELECT path, count(*) AS conversations, count(*) / (SELECT count(*) FROM paths)::DOUBLE AS share
FROM paths GROUP BY path
