-- Staged accounts: strict integers, trimmed text, whole-row duplicates removed.
SELECT DISTINCT
    CAST(instance AS BIGINT) AS instance,
    CAST(account_id AS BIGINT) AS account_id,
    trim(CAST(account_name AS VARCHAR), ' ' || chr(160)) AS account_name,
    trim(CAST(timezone AS VARCHAR), ' ' || chr(160)) AS timezone,
    CAST(business_open_hour AS INTEGER) AS business_open_hour,
    CAST(business_close_hour AS INTEGER) AS business_close_hour
FROM accounts
