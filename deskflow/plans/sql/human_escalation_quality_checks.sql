-- The five escalation checks in long form.
SELECT 'human_escalation_metrics' AS dataset, 'rows' AS check_name, (SELECT count(*) FROM human_escalation_metrics) AS check_value
UNION ALL SELECT 'human_escalation_metrics', 'missing_first_human_reply',
    (SELECT count(*) FROM human_escalation_metrics WHERE first_human_reply_created_at_utc IS NULL)
UNION ALL SELECT 'human_escalation_metrics', 'negative_human_wait_until_first_reply',
    (SELECT count(*) FROM human_escalation_metrics WHERE human_wait_until_first_reply_minutes < 0)
UNION ALL SELECT 'human_escalation_metrics', 'reply_before_assignment',
    (SELECT count(*) FROM human_escalation_metrics WHERE has_human_reply_before_assignment)
UNION ALL SELECT 'human_escalation_metrics', 'conversations_with_quality_issue',
    (SELECT count(*) FROM human_escalation_metrics WHERE has_data_quality_issue)
