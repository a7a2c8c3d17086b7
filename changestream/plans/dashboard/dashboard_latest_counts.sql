SELECT namespace, coalesce(try_cast(change_count AS BIGINT), 0) AS change_count, window_start, window_end
FROM count_rows
QUALIFY row_number() OVER (PARTITION BY namespace ORDER BY window_start DESC NULLS LAST, row_key) = 1
