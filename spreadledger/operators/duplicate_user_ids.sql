-- duplicate_user_ids: reference result in DuckDB SQL over the input tables.
SELECT user_id, COUNT(*)::BIGINT AS listings FROM user_ids
WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) >= 2
