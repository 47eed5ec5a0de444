-- top_of_book: reference result in DuckDB SQL over the input tables.
SELECT updated_at, sequence, timezone('UTC', arrived_at) AS arrived_at, bids[1].book AS book,
       list_max(list_transform(list_filter(bids, lambda x: regexp_full_match(x.price, '-?[0-9]+(\.[0-9]+)?')), lambda x: CAST(x.price AS DOUBLE))) AS bid, list_min(list_transform(list_filter(asks, lambda x: regexp_full_match(x.price, '-?[0-9]+(\.[0-9]+)?')), lambda x: CAST(x.price AS DOUBLE))) AS ask
FROM book_snapshots
