-- snapshots_in_window: reference result in DuckDB SQL over the input tables.
SELECT asks, bids, updated_at, sequence, timezone('UTC', arrived_at) AS arrived_at FROM book_snapshots
WHERE TRY_CAST(updated_at AS TIMESTAMPTZ) BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-06-01 00:10:00+00'
