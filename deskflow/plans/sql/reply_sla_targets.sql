-- Replies later than the tenant's own targets, by tenant and UTC creation date.
SELECT s.instance, s.account_id, CAST(s.created_at_utc AS DATE) AS created_date,
    any_value(t.reply_target) AS first_reply_target_minutes,
    count(s.first_reply_time_minutes) AS replied_conversations,
    CASE WHEN any_value(t.reply_target) IS NOT NULL
         THEN count(*) FILTER (WHERE s.first_reply_time_minutes > t.reply_target) END AS first_reply_breaches,
    any_value(t.human_target) AS first_human_reply_target_minutes,
    count(s.first_human_reply_time_minutes) AS human_replied_conversations,
    CASE WHEN any_value(t.human_target) IS NOT NULL
         THEN count(*) FILTER (WHERE s.first_human_reply_time_minutes > t.human_target) END AS first_human_reply_breaches
FROM service_time_metrics s
LEFT JOIN (
    SELECT instance, account_id, min(first_reply_target_minutes) AS reply_target,
        min(first_human_reply_target_minutes) AS human_target
    FROM reply_targets GROUP BY instance, account_id
) t ON s.instance = t.instance AND s.account_id = t.account_id
GROUP BY s.instance, s.account_id, CAST(s.created_at_utc AS DATE)
