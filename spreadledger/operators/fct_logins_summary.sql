-- fct_logins_summary: reference result in DuckDB SQL over the input tables.
WITH logins AS (
    SELECT date, user_id, COUNT(*) FILTER (WHERE event_name LIKE '%login%')::BIGINT AS login_events
    FROM (SELECT CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS date, user_id, event_name FROM app_events)
    WHERE date IS NOT NULL
    GROUP BY date, user_id
)
SELECT * FROM logins
