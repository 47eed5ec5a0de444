-- dedup_snapshots_by_book: reference result in DuckDB SQL over the input tables.
SELECT book, updated_at, sequence, v.asks AS asks, v.bids AS bids, timezone('UTC', v.arrived_at) AS arrived_at
FROM (SELECT bids[1].book AS book, updated_at, sequence,
             MIN(struct_pack(arrived_at := arrived_at, asks := asks, bids := bids)) AS v
      FROM book_snapshots GROUP BY ALL)
