-- rejected_transactions: reference result in DuckDB SQL over the input tables.
SELECT 'deposit' AS source, deposit_id AS transaction_id, event_timestamp
FROM deposits WHERE (CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END) IS NULL
UNION ALL
SELECT 'withdrawal' AS source, withdrawal_id AS transaction_id, event_timestamp
FROM withdrawals WHERE (CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END) IS NULL
