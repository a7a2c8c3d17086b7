-- The rows of the counts store: the last row of each key, with the last cell of each name.
WITH listed AS (
    SELECT reply_id,
           from_json(
               try_cast(body AS JSON),
               '{"Row": [{"key": "VARCHAR", "Cell": [{"column": "VARCHAR", "$": "VARCHAR"}]}]}'
           )."Row" AS entries
    FROM counts_store_scans
), decoded AS (
    SELECT reply_id, place, decode(from_base64(entry.key)) AS row_key,
           list_transform(entry."Cell", lambda cell: {
               'name': split_part(decode(from_base64(cell."column")), ':', 2),
               'text': decode(from_base64(cell."$"))
           }) AS cells
    FROM (SELECT reply_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed)
)
SELECT row_key,
       list_filter(cells, lambda cell: cell.name = 'namespace')[-1].text AS "namespace",
       list_filter(cells, lambda cell: cell.name = 'change_count')[-1].text AS "change_count",
       list_filter(cells, lambda cell: cell.name = 'window_start')[-1].text AS "window_start",
       list_filter(cells, lambda cell: cell.name = 'window_end')[-1].text AS "window_end"
FROM decoded
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY reply_id DESC, place DESC) = 1
