-- Whether each request can be searched.
SELECT query_id, CASE WHEN lower(criterion) = 'text' THEN 'text' ELSE 'image' END AS mode,
  CASE WHEN lower(criterion) = 'text' AND (query_text IS NULL OR trim(query_text) = '') THEN 'empty_text'
       WHEN query_embedding IS NULL THEN 'no_embedding'
       WHEN len(query_embedding) <> 512 THEN 'wrong_dim'
       WHEN list_bool_or(list_transform(query_embedding, lambda x: x IS NULL OR isnan(x))) THEN 'bad_element'
       ELSE 'ok' END AS status
FROM search_requests
