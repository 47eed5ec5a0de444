-- snapshot_duplicates_by_hour: reference result in DuckDB SQL over the input tables.
WITH per_key AS (
    SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', arrived_at)) AS landing_hour_utc, updated_at, sequence, COUNT(*) AS copies
    FROM book_snapshots GROUP BY ALL
)
SELECT landing_hour_utc AS landing_hour, SUM(copies)::BIGINT AS landed, COUNT(*)::BIGINT AS distinct_snapshots,
       (SUM(copies) - COUNT(*))::BIGINT AS repeats
FROM per_key GROUP BY landing_hour_utc
