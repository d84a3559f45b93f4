-- Every dump row's key with its payload as a map from top-level name to text value.
WITH parsed AS (
  SELECT key, CASE WHEN json_valid(json_column) THEN (CASE WHEN json_type(json_column) = 'OBJECT' THEN json_column END) END AS j
  FROM edition_dump
)
SELECT key,
       CASE WHEN j IS NOT NULL THEN map_from_entries(list_transform(json_keys(j),
            lambda k: {'k': k, 'v': json_extract_string(j, '$."' || replace(k, '"', '\"') || '"')})) END AS payload
FROM parsed
