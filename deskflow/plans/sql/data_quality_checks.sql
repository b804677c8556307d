-- The twelve staging checks in long form.
SELECT 'accounts' AS dataset, 'rows' AS check_name, (SELECT count(*) FROM stg_accounts) AS check_value
UNION ALL SELECT 'agents', 'rows', (SELECT count(*) FROM stg_agents)
UNION ALL SELECT 'conversations', 'rows', (SELECT count(*) FROM stg_conversations)
UNION ALL SELECT 'conversation_events', 'rows', (SELECT count(*) FROM stg_conversation_events)
UNION ALL SELECT 'conversations', 'duplicate_conversation_key',
    (SELECT count(*) - count(DISTINCT (instance, account_id, conversation_id)) FROM stg_conversations)
UNION ALL SELECT 'conversation_events', 'duplicate_event_key',
    (SELECT count(*) - count(DISTINCT (instance, account_id, event_id)) FROM stg_conversation_events)
UNION ALL SELECT 'conversations', 'raw_exact_duplicates_removed',
    (SELECT count(*) FROM support_conversations) - (SELECT count(*) FROM stg_conversations)
UNION ALL SELECT 'conversation_events', 'raw_exact_duplicates_removed',
    (SELECT count(*) FROM conversation_events) - (SELECT count(*) FROM stg_conversation_events)
UNION ALL SELECT 'conversations', 'missing_created_at',
    (SELECT count(*) FROM stg_conversations WHERE created_at_utc IS NULL)
UNION ALL SELECT 'conversation_events', 'missing_created_at',
    (SELECT count(*) FROM stg_conversation_events WHERE created_at_utc IS NULL)
UNION ALL SELECT 'conversation_events', 'events_without_matching_conversation',
    (SELECT count(*) FROM stg_conversation_events e WHERE NOT EXISTS (
        SELECT 1 FROM stg_conversations c
        WHERE c.instance = e.instance AND c.account_id = e.account_id AND c.conversation_id = e.conversation_id))
UNION ALL SELECT 'conversation_events', 'unknown_event_type',
    (SELECT count(*) FROM stg_conversation_events WHERE event_type IS NOT NULL AND event_type NOT IN (
        'conversation_created', 'conversation_assignment_changed', 'conversation_resolved', 'conversation_opened'))
