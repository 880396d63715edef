-- Retrieval text of each JSON request: '<skin type> skin with concerns: <a, b>'.
SELECT request_id, skin_type || ' skin with concerns: ' || array_to_string(concerns, ', ') AS query_text
FROM normalize_requests
WHERE channel = 'api'
