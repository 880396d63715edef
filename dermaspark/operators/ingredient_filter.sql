-- Pool rows, matching pool rows and fallback per JSON request.
WITH terms AS (
    SELECT request_id, ingredients AS terms FROM normalize_requests WHERE channel = 'api'
), f AS (
    SELECT p.request_id, len(t.terms) > 0 AS has_terms,
           CASE WHEN len(t.terms) = 0 THEN true
                ELSE len(list_filter(t.terms, lambda x: len(list_filter(p.ingredient_list, lambda y: contains(y, x))) > 0)) > 0
           END AS matched
    FROM pool_rows p JOIN terms t ON t.request_id = p.request_id
)
SELECT request_id, count(*) AS pool_rows, count(*) FILTER (WHERE matched) AS matched_rows,
       bool_or(has_terms) AND count(*) FILTER (WHERE matched) = 0 AS used_fallback
FROM f GROUP BY request_id
