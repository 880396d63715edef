-- As recommend, but a request whose terms match no pool row gets no rows.
WITH terms AS (
    SELECT request_id, ingredients AS terms FROM normalize_requests WHERE channel = 'api'
), f AS (
    SELECT p.*,
           CASE WHEN len(t.terms) = 0 THEN true
                ELSE len(list_filter(t.terms, lambda x: len(list_filter(p.ingredient_list, lambda y: contains(y, x))) > 0)) > 0
           END AS matched
    FROM pool_rows p JOIN terms t ON t.request_id = p.request_id
), scored AS (
    SELECT *, 0.4 * sim_score + 0.3 * sentiment_score_norm + 0.2 * rating_norm + 0.1 * recommend_norm AS total_score
    FROM f WHERE matched AND sentiment_score_norm IS NOT NULL AND rating_norm IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_score DESC, pool_rank) AS rank FROM scored
)
SELECT request_id, rank::INTEGER AS rank, review_seq, product_id, product_name, brand_name, concerns, ingredient_list,
       sim_score, total_score
FROM ranked WHERE rank <= 3
