-- raw_rows_for_days: reference result in DuckDB SQL over the input tables.
SELECT * FROM (
    SELECT deposit_id, event_timestamp, user_id, amount, currency, tx_status, CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS date FROM deposits
) WHERE date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
