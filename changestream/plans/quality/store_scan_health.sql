WITH listed AS (
    SELECT store,
           from_json(try_cast(body AS JSON), '{"Row": [{"key": "VARCHAR", "Cell": ["JSON"]}]}')."Row" AS entries
    FROM (
        SELECT 'raw' AS store, body FROM raw_store_scans
        UNION ALL
        SELECT 'counts', body FROM counts_store_scans
    )
), entries AS (
    SELECT store, unnest(entries) AS entry FROM listed
)
SELECT store,
       (SELECT count(*) FROM listed WHERE store = s.store) AS replies,
       (SELECT count(*) FROM listed WHERE store = s.store AND coalesce(len(entries), 0) = 0) AS useless_replies,
       (SELECT count(entry.key) FROM entries WHERE store = s.store) AS listed_rows,
       (SELECT count(entry.key) FROM entries WHERE store = s.store AND coalesce(len(entry."Cell"), 0) = 0)
           AS rows_without_cells,
       (SELECT count(entry.key) - count(DISTINCT entry.key) FROM entries WHERE store = s.store) AS repeated_rows
FROM (VALUES ('raw'), ('counts')) s(store)
