-- Staged events: trimmed lower-case type, lenient user id and times.
SELECT DISTINCT
    CAST(id AS BIGINT) AS event_id,
    lower(trim(event_type, ' ' || chr(160))) AS event_type,
    CAST(account_id AS BIGINT) AS account_id,
    CAST(inbox_id AS BIGINT) AS inbox_id,
    CASE WHEN regexp_full_match(user_id, '\s*[+-]?\d+(\.0*)?\s*')
         THEN CAST(CAST(trim(user_id) AS DECIMAL(38, 0)) AS BIGINT) END AS user_id,
    CAST(conversation_id AS BIGINT) AS conversation_id,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at_utc,
    CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at_utc,
    CAST(instance AS BIGINT) AS instance
FROM conversation_events
