-- Raw values present but turned null by a lenient staging rule.
SELECT 'agents' AS dataset, 'account_id' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(account_id AS VARCHAR) AS raw_value
FROM agents
WHERE account_id IS NOT NULL AND trim(CAST(account_id AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(account_id AS VARCHAR), '\s*[+-]?\d+(\.0*)?\s*'))
UNION ALL
SELECT 'agents' AS dataset, 'created_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(created_at AS VARCHAR) AS raw_value
FROM agents
WHERE created_at IS NOT NULL AND trim(CAST(created_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(created_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(created_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'agents' AS dataset, 'updated_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(updated_at AS VARCHAR) AS raw_value
FROM agents
WHERE updated_at IS NOT NULL AND trim(CAST(updated_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(updated_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(updated_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'agents' AS dataset, 'active_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(active_at AS VARCHAR) AS raw_value
FROM agents
WHERE active_at IS NOT NULL AND trim(CAST(active_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(active_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(active_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'support_conversations' AS dataset, 'assignee_id' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(assignee_id AS VARCHAR) AS raw_value
FROM support_conversations
WHERE assignee_id IS NOT NULL AND trim(CAST(assignee_id AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(assignee_id AS VARCHAR), '\s*[+-]?\d+(\.0*)?\s*'))
UNION ALL
SELECT 'support_conversations' AS dataset, 'created_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(created_at AS VARCHAR) AS raw_value
FROM support_conversations
WHERE created_at IS NOT NULL AND trim(CAST(created_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(created_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(created_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'support_conversations' AS dataset, 'updated_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(updated_at AS VARCHAR) AS raw_value
FROM support_conversations
WHERE updated_at IS NOT NULL AND trim(CAST(updated_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(updated_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(updated_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'support_conversations' AS dataset, 'contact_last_seen_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(contact_last_seen_at AS VARCHAR) AS raw_value
FROM support_conversations
WHERE contact_last_seen_at IS NOT NULL AND trim(CAST(contact_last_seen_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(contact_last_seen_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(contact_last_seen_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'support_conversations' AS dataset, 'agent_last_seen_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(agent_last_seen_at AS VARCHAR) AS raw_value
FROM support_conversations
WHERE agent_last_seen_at IS NOT NULL AND trim(CAST(agent_last_seen_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(agent_last_seen_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(agent_last_seen_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'support_conversations' AS dataset, 'assignee_last_seen_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(assignee_last_seen_at AS VARCHAR) AS raw_value
FROM support_conversations
WHERE assignee_last_seen_at IS NOT NULL AND trim(CAST(assignee_last_seen_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(assignee_last_seen_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(assignee_last_seen_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'support_conversations' AS dataset, 'first_reply_created_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(first_reply_created_at AS VARCHAR) AS raw_value
FROM support_conversations
WHERE first_reply_created_at IS NOT NULL AND trim(CAST(first_reply_created_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(first_reply_created_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(first_reply_created_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'support_conversations' AS dataset, 'first_human_reply_created_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(first_human_reply_created_at AS VARCHAR) AS raw_value
FROM support_conversations
WHERE first_human_reply_created_at IS NOT NULL AND trim(CAST(first_human_reply_created_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(first_human_reply_created_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(first_human_reply_created_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'conversation_events' AS dataset, 'user_id' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(user_id AS VARCHAR) AS raw_value
FROM conversation_events
WHERE user_id IS NOT NULL AND trim(CAST(user_id AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(user_id AS VARCHAR), '\s*[+-]?\d+(\.0*)?\s*'))
UNION ALL
SELECT 'conversation_events' AS dataset, 'created_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(created_at AS VARCHAR) AS raw_value
FROM conversation_events
WHERE created_at IS NOT NULL AND trim(CAST(created_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(created_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(created_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
UNION ALL
SELECT 'conversation_events' AS dataset, 'updated_at' AS column_name, CAST(instance AS BIGINT) AS instance, CAST(id AS BIGINT) AS record_id, CAST(updated_at AS VARCHAR) AS raw_value
FROM conversation_events
WHERE updated_at IS NOT NULL AND trim(CAST(updated_at AS VARCHAR), ' ') <> '' AND NOT (regexp_full_match(CAST(updated_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND TRY_CAST(CAST(updated_at AS VARCHAR) AS TIMESTAMP) IS NOT NULL)
