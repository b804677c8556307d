-- First resolutions per tenant, with and without a human, and how many of them lasted a week.
WITH milestones AS (
    SELECT instance, account_id, conversation_id,
        min(created_at_utc) FILTER (WHERE event_type = 'conversation_resolved') AS resolved_at,
        min(created_at_utc) FILTER (WHERE event_type = 'conversation_created') AS created_event_at
    FROM stg_conversation_events
    GROUP BY instance, account_id, conversation_id
),
dated AS (
    SELECT c.instance, c.account_id, c.conversation_id, any_value(m.resolved_at) AS resolved_at,
        coalesce(any_value(m.created_event_at), min(c.created_at_utc)) AS created_at
    FROM stg_conversations c
    LEFT JOIN milestones m USING (instance, account_id, conversation_id)
    GROUP BY c.instance, c.account_id, c.conversation_id
),
contacts AS (
    SELECT DISTINCT instance, account_id, conversation_id, contact_id
    FROM stg_conversations
    WHERE contact_id IS NOT NULL
),
counted AS (
    SELECT * FROM dated
    WHERE resolved_at <= (SELECT max(created_at_utc) FROM stg_conversation_events) - INTERVAL 7 DAY
),
helped AS (
    SELECT DISTINCT instance, account_id, conversation_id
    FROM counted JOIN conversation_journey_intervals i USING (instance, account_id, conversation_id)
    WHERE i.interval_state = 'human_service' AND i.interval_start_at_utc < resolved_at
),
opened AS (
    SELECT DISTINCT instance, account_id, conversation_id
    FROM counted JOIN stg_conversation_events e USING (instance, account_id, conversation_id)
    WHERE e.event_type = 'conversation_opened'
        AND e.created_at_utc > resolved_at AND e.created_at_utc <= resolved_at + INTERVAL 7 DAY
),
returned AS (
    SELECT DISTINCT c.instance, c.account_id, c.conversation_id
    FROM counted c
    JOIN contacts mine USING (instance, account_id, conversation_id)
    JOIN contacts other
        ON other.instance = c.instance AND other.account_id = c.account_id
        AND other.contact_id = mine.contact_id AND other.conversation_id <> c.conversation_id
    JOIN dated d
        ON d.instance = c.instance AND d.account_id = c.account_id AND d.conversation_id = other.conversation_id
    WHERE d.created_at > c.resolved_at AND d.created_at <= c.resolved_at + INTERVAL 7 DAY
),
judged AS (
    SELECT instance, account_id,
        (instance, account_id, conversation_id) IN (SELECT (instance, account_id, conversation_id) FROM helped) AS had_human,
        (instance, account_id, conversation_id) IN (SELECT (instance, account_id, conversation_id) FROM opened) AS reopened,
        (instance, account_id, conversation_id) IN (SELECT (instance, account_id, conversation_id) FROM returned) AS recontacted
    FROM counted
)
SELECT instance, account_id, had_human,
    count(*) AS resolved_conversations,
    count(*) FILTER (WHERE reopened) AS reopened,
    count(*) FILTER (WHERE recontacted) AS recontacted,
    count(*) FILTER (WHERE NOT reopened AND NOT recontacted) AS lasting,
    (count(*) FILTER (WHERE NOT reopened AND NOT recontacted))::DOUBLE / count(*) AS lasting_share
FROM judged
GROUP BY instance, account_id, had_human
