-- The latest-revision catalogue after merging good delta lines into the dump.
WITH split AS (
  SELECT file_name, line_no, string_split(l, chr(9)) AS f FROM (
    SELECT file_name, line_no,
           CASE WHEN ends_with(l0, chr(13)) THEN l0[1:-2] ELSE l0 END AS l
    FROM (SELECT file_name, line_no,
                 CASE WHEN starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS l0
          FROM dump_delta_lines))
), typed AS (
  SELECT file_name, line_no, len(f) AS n, f[1] AS type, f[2] AS key,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS revision,
         CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
              THEN TRY_CAST(replace(f[4], 'T', ' ') AS TIMESTAMP) END AS last_modified,
         f[5] AS json_column
  FROM split
), good AS (
  SELECT file_name, line_no, type, key, revision, last_modified, json_column FROM typed
  WHERE n = 5 AND type <> '' AND key <> '' AND revision IS NOT NULL AND last_modified IS NOT NULL
    AND json_valid(json_column) AND json_type(json_column) = 'OBJECT'
), cand AS (
  SELECT key, revision, last_modified, 0 AS src, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no, json_column, type
  FROM edition_dump WHERE revision IS NOT NULL
  UNION ALL
  SELECT key, revision, last_modified, 1, file_name, line_no, json_column, type FROM good
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY revision DESC, last_modified DESC NULLS LAST, src DESC,
         file_name DESC NULLS LAST, line_no DESC NULLS LAST, json_column DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM cand
)
SELECT key, revision, last_modified, json_column FROM ranked WHERE rn = 1 AND type = '/type/edition'
