-- Kaplan-Meier estimate of the unresolved share by age, with the number at risk counted directly.
WITH aged AS (
    SELECT resolution_level, first_resolution_time_minutes IS NOT NULL AS done,
        CASE WHEN first_resolution_time_minutes IS NOT NULL THEN first_resolution_time_minutes
             WHEN is_resolved IS NOT TRUE THEN date_diff('second', date_trunc('second', created_at_utc),
                 date_trunc('second', (SELECT max(created_at_utc) FROM stg_conversation_events))) / 60.0 END AS age
    FROM service_time_metrics
),
whole AS (SELECT resolution_level, done, CAST(floor(age) AS BIGINT) AS age_minutes FROM aged WHERE age >= 0),
steps AS (
    SELECT r.resolution_level, r.age_minutes, r.resolved,
        (SELECT count(*) FROM whole w
         WHERE w.resolution_level IS NOT DISTINCT FROM r.resolution_level AND w.age_minutes >= r.age_minutes) AS at_risk
    FROM (SELECT resolution_level, age_minutes, count(*) AS resolved FROM whole WHERE done GROUP BY ALL) r
)
SELECT resolution_level, age_minutes, at_risk, resolved,
    product(1 - resolved::DOUBLE / at_risk) OVER (PARTITION BY resolution_level ORDER BY age_minutes) AS unresolved_share
FROM steps
