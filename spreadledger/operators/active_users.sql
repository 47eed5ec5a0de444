-- active_users: reference result in DuckDB SQL over the input tables.
WITH placed_rows AS (
    SELECT CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS date, user_id, 'withdrawal' AS transaction_type, interface, amount, currency, tx_status
    FROM withdrawals
    UNION ALL
    SELECT CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS date, user_id, 'deposit' AS transaction_type, CAST(NULL AS VARCHAR) AS interface, amount, currency, tx_status
    FROM deposits
), tx AS (
    SELECT DISTINCT * FROM placed_rows WHERE date IS NOT NULL
),
fact AS (
    SELECT date, user_id, currency,
           SUM(CASE WHEN transaction_type = 'deposit' AND tx_status = 'complete' THEN amount ELSE 0 END)::DOUBLE AS deposit_amt,
           SUM(CASE WHEN transaction_type = 'withdrawal' AND tx_status = 'complete' THEN amount ELSE 0 END)::DOUBLE AS withdrawal_amt,
           COUNT(*) FILTER (WHERE transaction_type = 'deposit' AND tx_status = 'complete')::BIGINT AS deposit_tx,
           COUNT(*) FILTER (WHERE transaction_type = 'withdrawal' AND tx_status = 'complete')::BIGINT AS withdrawal_tx,
           COUNT(*)::BIGINT AS total_tx
    FROM tx
    GROUP BY date, user_id, currency
)
SELECT COUNT(DISTINCT user_id)::BIGINT AS active_users FROM fact WHERE date = DATE '2023-06-15'
