-- Top 3 pool rows per JSON request: ingredient filter with fallback, then
-- 0.4 sim + 0.3 sentiment norm + 0.2 rating norm + 0.1 recommend norm.
WITH terms AS (
    SELECT request_id, ingredients AS terms FROM normalize_requests WHERE channel = 'api'
), f AS (
    SELECT p.*, len(t.terms) > 0 AS has_terms,
           CASE WHEN len(t.terms) = 0 THEN true
                ELSE len(list_filter(t.terms, lambda x: len(list_filter(p.ingredient_list, lambda y: contains(y, x))) > 0)) > 0
           END AS matched
    FROM pool_rows p JOIN terms t ON t.request_id = p.request_id
), g AS (
    SELECT *, bool_or(matched) OVER (PARTITION BY request_id) AS any_match FROM f
), kept AS (
    SELECT *, has_terms AND NOT any_match AS used_fallback
    FROM g
    WHERE (matched OR (has_terms AND NOT any_match))
      AND sentiment_score_norm IS NOT NULL AND rating_norm IS NOT NULL
), scored AS (
    SELECT *, 0.4 * sim_score + 0.3 * sentiment_score_norm + 0.2 * rating_norm + 0.1 * recommend_norm AS total_score
    FROM kept
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_score DESC, pool_rank) AS rank FROM scored
)
SELECT request_id, rank::INTEGER AS rank, review_seq, product_id, product_name, brand_name, concerns, ingredient_list,
       sim_score, total_score, used_fallback
FROM ranked WHERE rank <= 3
