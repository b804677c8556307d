-- Service minutes credited to each interval's own assignee.
SELECT instance, assigned_user_id, interval_state, count(*) AS intervals,
       count(DISTINCT (instance, account_id, conversation_id)) AS conversations,
       sum(date_diff('second', interval_start_at_utc, interval_end_at_utc)) / 60.0::DOUBLE AS total_minutes,
       sum(date_diff('second', interval_start_at_utc, interval_end_at_utc)) / 60.0::DOUBLE / count(*) AS avg_interval_minutes
FROM conversation_journey_intervals
WHERE interval_state IN ('ai_service', 'human_service', 'unknown_assignee_service')
GROUP BY instance, assigned_user_id, interval_state
