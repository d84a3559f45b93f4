-- Exact L2 hits with their display fields.
WITH q AS (
  SELECT query_id, list_transform(query_embedding, lambda x: x::DOUBLE) AS qv FROM search_requests
  WHERE query_embedding IS NOT NULL AND len(query_embedding) = 512 AND NOT list_bool_or(list_transform(query_embedding, lambda x: x IS NULL OR isnan(x))) AND lower(criterion) = 'text'
), c AS (
  SELECT *, list_transform(image_embedding, lambda x: x::DOUBLE) AS cv FROM cover_vectors
  WHERE title IS NOT NULL AND octet_length(encode(title)) <= 500 AND image_embedding IS NOT NULL AND len(image_embedding) = 512 AND NOT list_bool_or(list_transform(image_embedding, lambda x: x IS NULL OR isnan(x)))
), pairs AS (
  SELECT q.query_id, c.image_url, c.title, c.description,
         CASE WHEN sqrt(list_dot_product(qv, qv)) * sqrt(list_dot_product(cv, cv)) > 0
              THEN list_dot_product(qv, cv) / (sqrt(list_dot_product(qv, qv)) * sqrt(list_dot_product(cv, cv)))
              ELSE 0 END AS cos_sim,
         list_sum(list_transform(list_zip(qv, cv), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS l2
  FROM q, c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY l2, image_url, title NULLS FIRST) AS rn FROM pairs
)
SELECT query_id, CAST(rn AS INTEGER) AS rank, title, description, image_url, l2 AS distance FROM ranked WHERE rn <= 3
