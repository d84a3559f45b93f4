-- Presence of each edition field in edition payloads.
WITH parsed AS (
  SELECT CASE WHEN json_valid(json_column) THEN (CASE WHEN json_type(json_column) = 'OBJECT' THEN json_column END) END AS j
  FROM edition_dump WHERE type = '/type/edition'
), editions AS (
  SELECT json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.isbn_10') AS isbn_10,
         json_extract_string(j, '$.isbn_13') AS isbn_13, json_extract_string(j, '$.publish_date') AS publish_date,
         json_extract_string(j, '$.key') AS key, json_extract_string(j, '$.subjects') AS subjects,
         json_extract_string(j, '$.description') AS description, json_extract_string(j, '$.genres') AS genres,
         json_extract_string(j, '$.number_of_pages') AS number_of_pages, json_extract_string(j, '$.languages') AS languages
  FROM parsed
)
SELECT 'title' AS field, count(*) AS rows, count(title) AS present FROM editions
UNION ALL SELECT 'isbn_10' AS field, count(*) AS rows, count(isbn_10) AS present FROM editions
UNION ALL SELECT 'isbn_13' AS field, count(*) AS rows, count(isbn_13) AS present FROM editions
UNION ALL SELECT 'publish_date' AS field, count(*) AS rows, count(publish_date) AS present FROM editions
UNION ALL SELECT 'key' AS field, count(*) AS rows, count(key) AS present FROM editions
UNION ALL SELECT 'subjects' AS field, count(*) AS rows, count(subjects) AS present FROM editions
UNION ALL SELECT 'description' AS field, count(*) AS rows, count(description) AS present FROM editions
UNION ALL SELECT 'genres' AS field, count(*) AS rows, count(genres) AS present FROM editions
UNION ALL SELECT 'number_of_pages' AS field, count(*) AS rows, count(number_of_pages) AS present FROM editions
UNION ALL SELECT 'languages' AS field, count(*) AS rows, count(languages) AS present FROM editions
