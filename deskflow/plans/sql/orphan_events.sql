-- Staged events with no staged conversation of the same key.
SELECT e.* FROM stg_conversation_events e
WHERE NOT EXISTS (
    SELECT 1 FROM stg_conversations c
    WHERE c.instance = e.instance AND c.account_id = e.account_id AND c.conversation_id = e.conversation_id)
