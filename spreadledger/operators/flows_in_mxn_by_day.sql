-- flows_in_mxn_by_day: reference result in DuckDB SQL over the input tables.
WITH placed_rows AS (
    SELECT CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS date, user_id, 'withdrawal' AS transaction_type, interface, amount, currency, tx_status
    FROM withdrawals
    UNION ALL
    SELECT CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)?')
              AND substr(event_timestamp, 1, 4) <> '0000'
              AND try_strptime(substr(event_timestamp, 1, 10) || ' ' || substr(event_timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN CAST(substr(event_timestamp, 1, 10) AS DATE) END AS date, user_id, 'deposit' AS transaction_type, CAST(NULL AS VARCHAR) AS interface, amount, currency, tx_status
    FROM deposits
), tx AS (
    SELECT DISTINCT * FROM placed_rows WHERE date IS NOT NULL
),
fact AS (
    SELECT date, user_id, currency,
           SUM(CASE WHEN transaction_type = 'deposit' AND tx_status = 'complete' THEN amount ELSE 0 END)::DOUBLE AS deposit_amt,
           SUM(CASE WHEN transaction_type = 'withdrawal' AND tx_status = 'complete' THEN amount ELSE 0 END)::DOUBLE AS withdrawal_amt,
           COUNT(*) FILTER (WHERE transaction_type = 'deposit' AND tx_status = 'complete')::BIGINT AS deposit_tx,
           COUNT(*) FILTER (WHERE transaction_type = 'withdrawal' AND tx_status = 'complete')::BIGINT AS withdrawal_tx,
           COUNT(*)::BIGINT AS total_tx
    FROM tx
    GROUP BY date, user_id, currency
), priced AS (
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
), prices AS (
    SELECT left(book, length(book) - 4) AS currency, AVG((bid + ask) / 2) AS price
    FROM slots WHERE report_date = DATE '2024-06-01' AND bid IS NOT NULL AND ask IS NOT NULL AND book LIKE '%\_mxn' ESCAPE '\' AND book <> 'mxn_mxn'
    GROUP BY ALL
    UNION ALL SELECT 'mxn', 1
)
SELECT date, COALESCE(SUM(deposit_amt * price), 0)::DOUBLE AS deposited_mxn, COALESCE(SUM(withdrawal_amt * price), 0)::DOUBLE AS withdrawn_mxn,
       COALESCE(SUM(deposit_tx + withdrawal_tx) FILTER (WHERE price IS NULL), 0)::BIGINT AS unpriced_tx
FROM fact LEFT JOIN prices USING (currency) GROUP BY date
