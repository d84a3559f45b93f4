-- ISBN-13 then ISBN-10 values of each recent fiction row.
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
), curated AS (
  SELECT title, isbn_10, isbn_13, publish_date, key, subjects, description, genres,
         TRY_CAST(regexp_extract(number_of_pages, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS number_of_pages,
         languages, TRY_CAST(regexp_extract(publish_date, '[0-9]{4}', 0) AS INTEGER) AS year
  FROM editions
  WHERE languages LIKE '%/languages/eng%' AND NOT lower(subjects) LIKE '%juvenile%'
    AND NOT lower(subjects) LIKE '%children%' AND lower(subjects) LIKE '%fiction%'
), recent AS (SELECT * FROM curated WHERE number_of_pages >= 100 AND year >= 2010)
SELECT key, coalesce((CASE WHEN (CASE WHEN json_valid(isbn_13) THEN json_type(isbn_13) END) = 'ARRAY' THEN from_json(isbn_13, '["VARCHAR"]') END), []) || coalesce((CASE WHEN (CASE WHEN json_valid(isbn_10) THEN json_type(isbn_10) END) = 'ARRAY' THEN from_json(isbn_10, '["VARCHAR"]') END), []) AS isbns FROM recent
