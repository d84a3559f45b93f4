-- Why each cover row cannot enter the vector collection.
SELECT key, isbn_single, image_url,
  CASE WHEN image_embedding IS NULL THEN 'null_vector'
       WHEN len(image_embedding) <> 512 THEN 'wrong_dim'
       WHEN list_bool_or(list_transform(image_embedding, lambda x: x IS NULL OR isnan(x))) THEN 'bad_element'
       WHEN title IS NULL THEN 'null_title'
       WHEN octet_length(encode(title)) > 500 THEN 'title_too_long' END AS reason
FROM cover_vectors
