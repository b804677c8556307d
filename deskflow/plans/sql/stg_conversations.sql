-- Staged conversations: renamed keys, lenient assignee and times, blank label list and level as null.
SELECT DISTINCT
    CAST(id AS BIGINT) AS conversation_id,
    CAST(instance AS BIGINT) AS instance,
    CAST(account_id AS BIGINT) AS account_id,
    CAST(inbox_id AS BIGINT) AS inbox_id,
    trim(inbox_name, ' ' || chr(160)) AS inbox_name,
    trim(team_name, ' ' || chr(160)) AS team_name,
    CASE WHEN regexp_full_match(assignee_id, '\s*[+-]?\d+(\.0*)?\s*')
         THEN CAST(CAST(trim(assignee_id) AS DECIMAL(38, 0)) AS BIGINT) END AS current_assignee_id,
    CAST(display_id AS BIGINT) AS display_id,
    CAST(contact_id AS BIGINT) AS contact_id,
    CAST(contact_inbox_id AS BIGINT) AS contact_inbox_id,
    lower(trim(status, ' ' || chr(160))) AS status,
    nullif(trim(cached_label_list, ' ' || chr(160)), '') AS cached_label_list,
    lower(nullif(trim(resolution_level, ' ' || chr(160)), '')) AS resolution_level,
    trim(uuid, ' ' || chr(160)) AS conversation_uuid,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at_utc,
    CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at_utc,
    CASE WHEN regexp_full_match(contact_last_seen_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(contact_last_seen_at AS TIMESTAMP) END AS contact_last_seen_at_utc,
    CASE WHEN regexp_full_match(agent_last_seen_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(agent_last_seen_at AS TIMESTAMP) END AS agent_last_seen_at_utc,
    CASE WHEN regexp_full_match(assignee_last_seen_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(assignee_last_seen_at AS TIMESTAMP) END AS assignee_last_seen_at_utc,
    CASE WHEN regexp_full_match(first_reply_created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(first_reply_created_at AS TIMESTAMP) END AS first_reply_created_at_utc,
    CASE WHEN regexp_full_match(first_human_reply_created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(first_human_reply_created_at AS TIMESTAMP) END AS first_human_reply_created_at_utc
FROM support_conversations
