-- dedup_snapshots: reference result in DuckDB SQL over the input tables.
SELECT v.asks AS asks, v.bids AS bids, updated_at, sequence, timezone('UTC', v.arrived_at) AS arrived_at
FROM (SELECT updated_at, sequence, MIN(struct_pack(arrived_at := arrived_at, asks := asks, bids := bids)) AS v
      FROM book_snapshots GROUP BY updated_at, sequence)
