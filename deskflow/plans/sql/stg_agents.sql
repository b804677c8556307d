-- Staged agents: lenient account id and times, trimmed lower-case role.
SELECT DISTINCT
    CAST(id AS BIGINT) AS agent_record_id,
    CASE WHEN regexp_full_match(CAST(account_id AS VARCHAR), '\s*[+-]?\d+(\.0*)?\s*')
         THEN CAST(CAST(trim(CAST(account_id AS VARCHAR)) AS DECIMAL(38, 0)) AS BIGINT) END AS account_id,
    CAST(instance AS BIGINT) AS instance,
    CAST(user_id AS BIGINT) AS user_id,
    trim(CAST(agent_name AS VARCHAR), ' ' || chr(160)) AS agent_name,
    lower(trim(CAST(agent_role AS VARCHAR), ' ' || chr(160))) AS agent_role,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at_utc,
    CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at_utc,
    CASE WHEN regexp_full_match(active_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(active_at AS TIMESTAMP) END AS active_at_utc,
    CAST(auto_offline AS BOOLEAN) AS auto_offline,
    CAST(is_ai_agent AS BOOLEAN) AS is_ai_agent
FROM agents
