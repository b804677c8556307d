-- Conversation and event keys with two or more different staged rows.
SELECT 'conversations' AS dataset, instance, account_id, conversation_id AS key_id, count(*) AS staged_rows
FROM stg_conversations GROUP BY instance, account_id, conversation_id HAVING count(*) >= 2
UNION ALL
SELECT 'conversation_events', instance, account_id, event_id, count(*)
FROM stg_conversation_events GROUP BY instance, account_id, event_id HAVING count(*) >= 2
