-- Delta lines read with the first line of each file as a header, leniently typed.
WITH firsts AS (SELECT file_name, min(line_no) AS first FROM dump_delta_lines GROUP BY file_name),
body AS (
  SELECT CASE WHEN ends_with(d.line, chr(13)) THEN d.line[1:-2] ELSE d.line END AS l
  FROM dump_delta_lines d JOIN firsts f ON d.file_name = f.file_name WHERE d.line_no <> f.first
), fields AS (
  SELECT string_split(l, chr(9)) AS f FROM body WHERE trim(l, ' ') <> ''
)
SELECT f[1] AS type, CASE WHEN len(f) >= 2 THEN f[2] END AS key,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS revision,
       CASE WHEN regexp_matches(f[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4][1:10] AS DATE) END AS last_modified,
       CASE WHEN len(f) >= 5 THEN f[5] END AS json_column
FROM fields
