-- The five service-metric checks in long form.
SELECT 'service_time_metrics' AS dataset, 'rows' AS check_name, (SELECT count(*) FROM service_time_metrics) AS check_value
UNION ALL SELECT 'service_time_metrics', 'resolved_without_resolution_time',
    (SELECT count(*) FROM service_time_metrics WHERE is_resolved AND resolution_time_minutes IS NULL)
UNION ALL SELECT 'service_time_metrics', 'negative_resolution_time',
    (SELECT count(*) FROM service_time_metrics WHERE resolution_time_minutes < 0)
UNION ALL SELECT 'service_time_metrics', 'negative_first_reply_time',
    (SELECT count(*) FROM service_time_metrics WHERE first_reply_time_minutes < 0)
UNION ALL SELECT 'service_time_metrics', 'conversations_with_quality_issue',
    (SELECT count(*) FROM service_time_metrics WHERE has_data_quality_issue)
