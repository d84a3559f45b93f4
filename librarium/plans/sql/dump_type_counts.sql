-- Rows, distinct keys and unreadable payloads per record type.
SELECT type, count(*) AS rows, count(DISTINCT key) AS keys,
       sum(CASE WHEN json_column IS NULL OR NOT json_valid(json_column)
                  OR (CASE WHEN json_valid(json_column) THEN json_type(json_column) END) <> 'OBJECT'
                THEN 1 ELSE 0 END) AS unreadable
FROM edition_dump GROUP BY type
