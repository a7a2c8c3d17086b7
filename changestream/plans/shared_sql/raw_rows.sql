-- The rows of the raw store: the last row of each key, with the last cell of each name.
WITH listed AS (
    SELECT reply_id,
           from_json(
               try_cast(body AS JSON),
               '{"Row": [{"key": "VARCHAR", "Cell": [{"column": "VARCHAR", "$": "VARCHAR"}]}]}'
           )."Row" AS entries
    FROM raw_store_scans
), decoded AS (
    SELECT reply_id, place, decode(from_base64(entry.key)) AS row_key,
           list_transform(entry."Cell", lambda cell: {
               'name': split_part(decode(from_base64(cell."column")), ':', 2),
               'text': decode(from_base64(cell."$"))
           }) AS cells
    FROM (SELECT reply_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed)
)
SELECT row_key,
       list_filter(cells, lambda cell: cell.name = 'id')[-1].text AS "id",
       list_filter(cells, lambda cell: cell.name = 'type')[-1].text AS "type",
       list_filter(cells, lambda cell: cell.name = 'title')[-1].text AS "title",
       list_filter(cells, lambda cell: cell.name = 'user')[-1].text AS "user",
       list_filter(cells, lambda cell: cell.name = 'bot')[-1].text AS "bot",
       list_filter(cells, lambda cell: cell.name = 'namespace')[-1].text AS "namespace",
       list_filter(cells, lambda cell: cell.name = 'timestamp')[-1].text AS "timestamp"
FROM decoded
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY reply_id DESC, place DESC) = 1
