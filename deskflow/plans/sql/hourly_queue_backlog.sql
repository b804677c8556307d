-- Conversations in the queue at each whole UTC hour, per tenant.
WITH q AS (
    SELECT instance, account_id, conversation_id, interval_end_at_utc,
        CASE WHEN date_trunc('hour', interval_start_at_utc) = interval_start_at_utc THEN interval_start_at_utc
             ELSE date_trunc('hour', interval_start_at_utc) + INTERVAL 1 HOUR END AS first_hour
    FROM conversation_journey_intervals
    WHERE interval_state = 'queue'
), hours AS (
    SELECT instance, account_id, conversation_id, interval_end_at_utc,
        unnest(generate_series(first_hour, interval_end_at_utc, INTERVAL 1 HOUR)) AS hour_at_utc
    FROM q WHERE first_hour < interval_end_at_utc
)
SELECT instance, account_id, CAST(hour_at_utc AS TIMESTAMP) AS hour_at_utc,
       count(DISTINCT conversation_id) AS queued_conversations, count(*) AS queue_intervals
FROM hours WHERE hour_at_utc < interval_end_at_utc
GROUP BY instance, account_id, hour_at_utc
