-- new_users_by_day: reference result in DuckDB SQL over the input tables.
WITH placed AS (
    SELECT user_id, CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS day FROM deposits
    UNION ALL SELECT user_id, CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS day FROM withdrawals
    UNION ALL SELECT user_id, CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS day FROM app_events
), first_day AS (
    SELECT user_id, MIN(day) AS date FROM placed WHERE day IS NOT NULL GROUP BY user_id
)
SELECT date, COUNT(*)::BIGINT AS new_users FROM first_day GROUP BY date
