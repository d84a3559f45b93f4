-- The latest download of every URL in the fetch log.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, attempt DESC, status DESC NULLS LAST,
         content_type DESC NULLS LAST, error DESC NULLS LAST, content DESC NULLS LAST) AS rn
  FROM cover_fetches
)
SELECT url, fetched_at, attempt, status, content_type, content, error,
       coalesce(status = 200 AND content IS NOT NULL AND octet_length(content) > 0, false) AS ok
FROM ranked WHERE rn = 1
