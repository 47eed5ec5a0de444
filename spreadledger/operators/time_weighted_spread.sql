-- time_weighted_spread: reference result in DuckDB SQL over the input tables.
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
), moments AS (
    SELECT book, orderbook_timestamp AS moment, MAX(spread) AS spread
    FROM slots WHERE book IS NOT NULL AND orderbook_timestamp IS NOT NULL GROUP BY ALL
), held AS (
    SELECT *, LEAST(COALESCE(LEAD(moment) OVER (PARTITION BY book ORDER BY moment), moment + INTERVAL 300 SECOND), moment + INTERVAL 300 SECOND) AS until
    FROM moments
), cut AS (
    SELECT book, spread, s AS slot_start,
           epoch(LEAST(until, s + INTERVAL 10 MINUTE)) - epoch(GREATEST(moment, s)) AS seconds
    FROM (SELECT *, UNNEST([time_bucket(INTERVAL 10 MINUTE, moment), time_bucket(INTERVAL 10 MINUTE, moment) + INTERVAL 10 MINUTE]) AS s FROM held)
    WHERE spread IS NOT NULL
)
SELECT book, CAST(slot_start AS DATE) AS report_date, strftime(slot_start, '%H%M') AS slot,
       SUM(seconds)::DOUBLE AS covered_seconds, SUM(spread * seconds) / SUM(seconds) AS avg_spread,
       COALESCE(SUM(seconds) FILTER (WHERE spread > 1.0), 0)::DOUBLE AS wide_seconds
FROM cut WHERE seconds > 0 GROUP BY ALL
