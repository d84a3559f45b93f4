-- Dump rows whose payload is missing or not one JSON object.
SELECT key, revision, last_modified,
       CASE WHEN json_column IS NULL THEN 'null' ELSE 'unparsable' END AS reason
FROM edition_dump
WHERE json_column IS NULL OR NOT json_valid(json_column)
   OR (CASE WHEN json_valid(json_column) THEN json_type(json_column) END) <> 'OBJECT'
