-- Load of each human agent per UTC day, counted anew between any two changes.
WITH held AS (
    SELECT DISTINCT instance, account_id, conversation_id, assigned_user_id,
        date_trunc('second', interval_start_at_utc) AS s, date_trunc('second', interval_end_at_utc) AS e
    FROM conversation_journey_intervals WHERE interval_state = 'human_service'
), days AS (
    SELECT *, CAST(unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS TIMESTAMP) AS d FROM held WHERE s < e
), pieces AS (
    SELECT instance, assigned_user_id, CAST(d AS DATE) AS work_date, (account_id, conversation_id) AS conv,
        greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
    FROM days WHERE d < e
), marks AS (
    SELECT instance, assigned_user_id, work_date, s AS t FROM pieces
    UNION SELECT instance, assigned_user_id, work_date, e FROM pieces
), spans AS (
    SELECT *, lead(t) OVER (PARTITION BY instance, assigned_user_id, work_date ORDER BY t) AS u FROM marks
), loads AS (
    SELECT instance, assigned_user_id, work_date, date_diff('second', t, u) AS secs, count(DISTINCT conv) AS n
    FROM spans JOIN pieces USING (instance, assigned_user_id, work_date)
    WHERE pieces.s <= t AND t < pieces.e
    GROUP BY instance, assigned_user_id, work_date, t, u
), counted AS (
    SELECT instance, assigned_user_id, work_date, count(DISTINCT conv) AS conversations
    FROM pieces GROUP BY instance, assigned_user_id, work_date
)
SELECT instance, assigned_user_id, work_date, sum(secs) / 60.0 AS busy_minutes, sum(secs * n) / 60.0 AS conversation_minutes,
    max(n) AS peak_conversations, any_value(conversations) AS conversations
FROM loads JOIN counted USING (instance, assigned_user_id, work_date)
GROUP BY instance, assigned_user_id, work_date
