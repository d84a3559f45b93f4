-- The corpus with rows of equal title and vector collapsed to the smallest URL, key and ISBN.
SELECT title, publish_date, key, subjects, description, genres, number_of_pages, languages, isbn_single, image_url,
       image_embedding
FROM (
  SELECT *, row_number() OVER (PARTITION BY title, image_embedding ORDER BY image_url NULLS FIRST, key NULLS FIRST, isbn_single NULLS FIRST,
    publish_date NULLS FIRST, subjects NULLS FIRST, description NULLS FIRST, genres NULLS FIRST,
    number_of_pages NULLS FIRST, languages NULLS FIRST) AS rn
  FROM cover_vectors
  WHERE image_embedding IS NOT NULL AND len(image_embedding) = 512
    AND NOT list_bool_or(list_transform(image_embedding, lambda x: x IS NULL OR isnan(x)))
) WHERE rn = 1
