-- Contacts per tenant, and those with two or more distinct conversations.
SELECT instance, account_id, count(*) AS contacts, count(*) FILTER (WHERE n >= 2) AS repeat_contacts,
       max(n) AS max_conversations_per_contact
FROM (
    SELECT instance, account_id, contact_id, count(DISTINCT conversation_id) AS n
    FROM stg_conversations WHERE contact_id IS NOT NULL
    GROUP BY instance, account_id, contact_id
)
GROUP BY instance, account_id
