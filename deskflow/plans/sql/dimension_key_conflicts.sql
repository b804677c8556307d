-- Tenant and agent keys whose staged rows disagree, with the differing columns.
WITH acc AS (
    SELECT instance, account_id AS key_id, count(*) AS staged_rows,
        list_filter([
            CASE WHEN count(DISTINCT {'v': account_name}) > 1 THEN 'account_name' END,
            CASE WHEN count(DISTINCT {'v': business_close_hour}) > 1 THEN 'business_close_hour' END,
            CASE WHEN count(DISTINCT {'v': business_open_hour}) > 1 THEN 'business_open_hour' END,
            CASE WHEN count(DISTINCT {'v': timezone}) > 1 THEN 'timezone' END
        ], lambda x: x IS NOT NULL) AS cols
    FROM stg_accounts GROUP BY instance, account_id
), ag AS (
    SELECT instance, user_id AS key_id, count(*) AS staged_rows,
        list_filter([
            CASE WHEN count(DISTINCT {'v': account_id}) > 1 THEN 'account_id' END,
            CASE WHEN count(DISTINCT {'v': active_at_utc}) > 1 THEN 'active_at_utc' END,
            CASE WHEN count(DISTINCT {'v': agent_name}) > 1 THEN 'agent_name' END,
            CASE WHEN count(DISTINCT {'v': agent_role}) > 1 THEN 'agent_role' END,
            CASE WHEN count(DISTINCT {'v': auto_offline}) > 1 THEN 'auto_offline' END,
            CASE WHEN count(DISTINCT {'v': created_at_utc}) > 1 THEN 'created_at_utc' END,
            CASE WHEN count(DISTINCT {'v': is_ai_agent}) > 1 THEN 'is_ai_agent' END,
            CASE WHEN count(DISTINCT {'v': updated_at_utc}) > 1 THEN 'updated_at_utc' END
        ], lambda x: x IS NOT NULL) AS cols
    FROM stg_agents GROUP BY instance, user_id
)
SELECT 'accounts' AS dataset, instance, key_id, staged_rows, array_to_string(cols, ',') AS differing_columns
FROM acc WHERE staged_rows >= 2 AND len(cols) > 0
UNION ALL
SELECT 'agents', instance, key_id, staged_rows, array_to_string(cols, ',')
FROM ag WHERE staged_rows >= 2 AND len(cols) > 0
