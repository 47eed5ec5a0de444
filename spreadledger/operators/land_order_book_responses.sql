-- land_order_book_responses: reference result in DuckDB SQL over the input tables.
WITH ok AS (
    SELECT response_id, requested_at, book, body FROM book_responses
    WHERE CASE WHEN status < 400 AND json_valid(body) THEN json_type(body, '$.payload') = 'OBJECT' ELSE false END
), parsed AS (
    SELECT response_id, requested_at, book, from_json(json_extract(body, '$.payload'), '{"asks": [{"book": "VARCHAR", "price": "VARCHAR", "amount": "VARCHAR"}], "bids": [{"book": "VARCHAR", "price": "VARCHAR", "amount": "VARCHAR"}], "updated_at": "VARCHAR", "sequence": "VARCHAR"}') AS p FROM ok
)
SELECT p.asks AS asks, p.bids AS bids, p.updated_at AS updated_at, p.sequence AS sequence,
       strftime(timezone('UTC', requested_at), '%Y') AS year, strftime(timezone('UTC', requested_at), '%m') AS month,
       strftime(timezone('UTC', requested_at), '%d') AS day, strftime(timezone('UTC', requested_at), '%H') AS hour
FROM parsed WHERE book IN ('btc_mxn', 'usd_mxn')
