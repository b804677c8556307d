-- Three stakeholder sentences: N2 against N1 human minutes, slowest account, longest team wait.
SELECT 1 AS insight_order, 'Human service: N2 against N1' AS insight_title,
    'N2 averages ' || CAST(CAST(max(avg_human_service_minutes) FILTER (WHERE resolution_level = 'n2') AS DECIMAL(18, 2)) AS VARCHAR)
    || ' min of human service against '
    || CAST(CAST(max(avg_human_service_minutes) FILTER (WHERE resolution_level = 'n1') AS DECIMAL(18, 2)) AS VARCHAR)
    || ' min in N1.' AS insight_text
FROM report_resolution_level
UNION ALL
SELECT * FROM (
    SELECT 2, 'Account with the longest average resolution',
        account_name || ' averages ' || CAST(CAST(avg_resolution_time_minutes AS DECIMAL(18, 2)) AS VARCHAR) || ' min to resolution.'
    FROM report_account_ranking
    ORDER BY avg_resolution_time_minutes DESC NULLS LAST, account_name ASC NULLS LAST, conversations DESC
    LIMIT 1
)
UNION ALL
SELECT * FROM (
    SELECT 3, 'Longest wait after human escalation',
        account_name || ' / ' || team_name || ' averages '
        || CAST(CAST(avg_human_wait_until_first_reply_minutes AS DECIMAL(18, 2)) AS VARCHAR) || ' min until the first human reply.'
    FROM report_human_wait_by_team
    ORDER BY avg_human_wait_until_first_reply_minutes DESC NULLS LAST, account_name ASC NULLS LAST, team_name ASC NULLS LAST
    LIMIT 1
)
ORDER BY 1
