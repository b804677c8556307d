-- Rollup by label of the cached label list; a label repeated in one list counts once.
WITH facts AS (
    SELECT c.cached_label_list,
        c.status = 'resolved' OR e.first_resolved_at_utc IS NOT NULL AS is_resolved,
        date_diff('second', coalesce(e.created_at_utc, c.created_at_utc), e.last_resolved_at_utc) / 60.0::DOUBLE AS resolution_time_minutes,
        coalesce(e.human_service_minutes, 0.0) AS human_service_minutes
    FROM stg_conversations c
    LEFT JOIN stg_accounts a ON c.instance = a.instance AND c.account_id = a.account_id
    LEFT JOIN conversation_journey_event_summary e
        ON c.instance = e.instance AND c.account_id = e.account_id
       AND c.inbox_id = e.inbox_id AND c.conversation_id = e.conversation_id
), x AS (
    SELECT unnest(list_distinct(list_filter(list_transform(string_split(cached_label_list, ','), lambda s: trim(s)), lambda s: s <> ''))) AS label,
           is_resolved, resolution_time_minutes, human_service_minutes
    FROM facts
)
SELECT label, count(*) AS conversations, count(*) FILTER (WHERE is_resolved) AS resolved_conversations,
       (CAST(sum(CAST(round(resolution_time_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(resolution_time_minutes) AS DOUBLE) / 60.0) AS avg_resolution_time_minutes,
       (CAST(sum(CAST(round(human_service_minutes * 60) AS BIGINT)) AS DOUBLE) / CAST(count(human_service_minutes) AS DOUBLE) / 60.0) AS avg_human_service_minutes
FROM x GROUP BY label
