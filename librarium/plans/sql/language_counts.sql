-- Rows listing each language code.
WITH parsed AS (
  SELECT CASE WHEN json_valid(json_column) THEN (CASE WHEN json_type(json_column) = 'OBJECT' THEN json_column END) END AS j
  FROM edition_dump
), editions AS (
  SELECT json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.isbn_10') AS isbn_10,
         json_extract_string(j, '$.isbn_13') AS isbn_13, json_extract_string(j, '$.publish_date') AS publish_date,
         json_extract_string(j, '$.key') AS key, json_extract_string(j, '$.subjects') AS subjects,
         json_extract_string(j, '$.description') AS description, json_extract_string(j, '$.genres') AS genres,
         json_extract_string(j, '$.number_of_pages') AS number_of_pages, json_extract_string(j, '$.languages') AS languages
  FROM parsed
), items AS (
  SELECT row_number() OVER () AS rid, languages FROM editions
), codes AS (
  SELECT DISTINCT rid, substr(json_extract_string(e, '$.key'), 12) AS code
  FROM (SELECT rid, unnest(CASE WHEN (CASE WHEN json_valid(languages) THEN json_type(languages) END) = 'ARRAY'
                                THEN from_json(languages, '["JSON"]') END) AS e FROM items)
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.key') = 'VARCHAR'
    AND starts_with(json_extract_string(e, '$.key'), '/languages/')
)
SELECT code, count(*) AS editions FROM codes GROUP BY code
