-- Handovers per conversation; repeated interval rows count once per event.
WITH ev AS (
    SELECT DISTINCT instance, account_id, conversation_id, event_id, event_sequence, interval_state, assigned_user_id
    FROM conversation_journey_intervals
), prev AS (
    SELECT DISTINCT instance, account_id, conversation_id, event_sequence + 1 AS event_sequence, interval_state AS prev_state
    FROM ev
)
SELECT instance, account_id, conversation_id,
    count(DISTINCT CASE WHEN interval_state = 'human_service' THEN event_id END) AS human_intervals,
    count(DISTINCT CASE WHEN interval_state = 'ai_service' THEN event_id END) AS ai_intervals,
    count(DISTINCT CASE WHEN interval_state = 'human_service' THEN assigned_user_id END) AS distinct_human_assignees,
    count(DISTINCT assigned_user_id) AS distinct_assignees,
    count(DISTINCT CASE WHEN interval_state = 'queue' AND prev_state <> 'queue' THEN event_id END) AS queue_returns
FROM ev LEFT JOIN prev USING (instance, account_id, conversation_id, event_sequence)
GROUP BY instance, account_id, conversation_id
