-- Cover rows with a non-empty embedding.
SELECT * FROM cover_vectors WHERE image_embedding IS NOT NULL AND len(image_embedding) > 0
