-- Current revision of every record that is still an edition.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY revision DESC, last_modified DESC NULLS LAST,
                                json_column DESC NULLS LAST, type DESC NULLS LAST) AS rn
  FROM edition_dump WHERE revision IS NOT NULL
)
SELECT key, revision, last_modified, json_column FROM ranked WHERE rn = 1 AND type = '/type/edition'
