-- response_error_summary: reference result in DuckDB SQL over the input tables.
SELECT book, status, COUNT(*)::BIGINT AS responses,
       COUNT(*) FILTER (WHERE NOT COALESCE(CASE WHEN status < 400 AND json_valid(body) THEN json_type(body, '$.payload') = 'OBJECT' END, false))::BIGINT AS unusable
FROM book_responses GROUP BY book, status
