-- Human minutes of conversations answered by AI first, against those of the same inbox answered by a human first.
WITH once AS (
    SELECT DISTINCT instance, account_id, conversation_id, inbox_id, event_sequence, interval_state, interval_minutes
    FROM conversation_journey_intervals
),
answered AS (
    SELECT instance, account_id, conversation_id,
        arg_min(interval_state, event_sequence) FILTER (WHERE interval_state IN ('ai_service', 'human_service')) AS first_state,
        arg_min(inbox_id, event_sequence) FILTER (WHERE interval_state IN ('ai_service', 'human_service')) AS inbox_id,
        coalesce(sum(interval_minutes) FILTER (WHERE interval_state = 'human_service'), 0) AS human_minutes
    FROM once
    GROUP BY instance, account_id, conversation_id
),
usual AS (
    SELECT instance, account_id, inbox_id, avg(human_minutes) AS expected
    FROM answered
    WHERE first_state = 'human_service'
    GROUP BY instance, account_id, inbox_id
)
SELECT a.instance, a.account_id,
    count(*) AS ai_first_conversations,
    count(u.expected) AS matched_conversations,
    avg(a.human_minutes) FILTER (WHERE u.expected IS NOT NULL) AS avg_human_minutes,
    avg(u.expected) AS expected_human_minutes,
    sum(u.expected - a.human_minutes) AS saved_human_minutes
FROM answered a
LEFT JOIN usual u USING (instance, account_id, inbox_id)
WHERE a.first_state = 'ai_service'
GROUP BY a.instance, a.account_id
