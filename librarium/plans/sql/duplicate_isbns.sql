-- ISBNs listed by two or more current edition records.
WITH latest AS (
  SELECT key, revision, last_modified, json_column FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY revision DESC, last_modified DESC NULLS LAST,
                                  json_column DESC NULLS LAST, type DESC NULLS LAST) AS rn
    FROM edition_dump WHERE revision IS NOT NULL) WHERE rn = 1 AND type = '/type/edition'
), f AS (
  SELECT key, json_extract_string(json_column, '$.isbn_13') AS i13, json_extract_string(json_column, '$.isbn_10') AS i10
  FROM latest WHERE json_valid(json_column) AND json_type(json_column) = 'OBJECT'
), pairs AS (
  SELECT DISTINCT key, unnest(coalesce((CASE WHEN (CASE WHEN json_valid(i13) THEN json_type(i13) END) = 'ARRAY' THEN from_json(i13, '["VARCHAR"]') END), []) || coalesce((CASE WHEN (CASE WHEN json_valid(i10) THEN json_type(i10) END) = 'ARRAY' THEN from_json(i10, '["VARCHAR"]') END), [])) AS isbn FROM f
)
SELECT isbn, count(*) AS n_keys FROM pairs WHERE isbn <> '' GROUP BY isbn HAVING count(*) >= 2
