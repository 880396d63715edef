-- Normalised form requests, accepted unless the skin type is blank.
SELECT request_id, skin_type, skin_type <> '' AS accepted,
       CASE WHEN skin_type <> '' THEN NULL ELSE 'skin type is missing' END AS error
FROM normalize_requests WHERE channel = 'form'
