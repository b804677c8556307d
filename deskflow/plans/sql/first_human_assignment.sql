-- Earliest human-service interval per conversation, ties by event id (then the rest, for repeatability).
SELECT instance, account_id, inbox_id, conversation_id,
       assigned_user_id AS first_human_assignee_id,
       assigned_agent_name AS first_human_assignee_name,
       interval_start_at_utc AS first_human_assigned_at_utc
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY instance, account_id, conversation_id
        ORDER BY interval_start_at_utc, event_id, inbox_id, assigned_user_id, assigned_agent_name
    ) AS rn
    FROM conversation_journey_intervals
    WHERE interval_state = 'human_service'
) WHERE rn = 1
