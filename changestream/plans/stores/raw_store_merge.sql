SELECT t.*,
       CASE WHEN s.row_key IS NULL THEN 'inserted'
            WHEN s IS NOT DISTINCT FROM t THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM topic_records t
LEFT JOIN raw_rows s ON s.row_key = t.row_key
UNION ALL
SELECT *, 'kept'
FROM raw_rows
ANTI JOIN topic_records USING (row_key)
