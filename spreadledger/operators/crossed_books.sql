-- crossed_books: reference result in DuckDB SQL over the input tables.
WITH priced AS (
    SELECT TRY_CAST(updated_at AS TIMESTAMPTZ) AS orderbook_timestamp, sequence, arrived_at,
           bids[1].book AS book, list_max(list_transform(list_filter(bids, lambda x: regexp_full_match(x.price, '-?[0-9]+(\.[0-9]+)?')), lambda x: CAST(x.price AS DOUBLE))) AS bid, list_min(list_transform(list_filter(asks, lambda x: regexp_full_match(x.price, '-?[0-9]+(\.[0-9]+)?')), lambda x: CAST(x.price AS DOUBLE))) AS ask
    FROM book_snapshots
),
snap AS (
    SELECT orderbook_timestamp, sequence,
           MIN(struct_pack(arrived_at := arrived_at, book := book, bid := bid, ask := ask)) AS v
    FROM priced GROUP BY orderbook_timestamp, sequence
), report AS (
    SELECT timezone('UTC', orderbook_timestamp) AS orderbook_timestamp, v.book AS book, v.bid AS bid, v.ask AS ask,
           CASE WHEN v.ask <> 0 THEN ((v.ask - v.bid) * 100) / v.ask END AS spread
    FROM snap
), slots AS (
    SELECT *, CAST(orderbook_timestamp AS DATE) AS report_date,
           strftime(time_bucket(INTERVAL 10 MINUTE, orderbook_timestamp), '%H%M') AS slot
    FROM report
)
SELECT orderbook_timestamp, book, bid, ask, spread, report_date, slot FROM slots WHERE bid > ask
