-- Fact rows of conversation id 1 in every tenant.
SELECT conversation_id, account_name, inbox_name, team_name, resolution_level, created_at_utc,
       first_resolved_at_utc, last_resolved_at_utc, first_resolution_time_minutes, resolution_time_minutes
FROM service_time_metrics
WHERE conversation_id = 1
