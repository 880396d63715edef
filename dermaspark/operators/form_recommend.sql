-- Accepted form requests (non-blank skin type) ranked like JSON requests;
-- a request left with no rows gets one row with no_match true.
WITH forms AS (
    SELECT request_id, skin_type || ' skin with concerns: ' || array_to_string(concerns, ', ') AS query_text,
           ingredients AS terms
    FROM normalize_requests WHERE channel = 'form' AND skin_type <> ''
), words AS (
    SELECT DISTINCT query_text,
           list_transform(regexp_extract_all(lower(query_text), '[a-z0-9]+'),
                          lambda x: (('0x' || substr(md5(x), 1, 8))::UBIGINT % 512)::INTEGER) AS buckets
    FROM forms
), qv AS (
    SELECT query_text, list_transform(range(512), lambda i: len(list_filter(buckets, lambda b: b = i))::DOUBLE) AS qv
    FROM words
), scored AS (
    SELECT f.request_id, f.terms, r.*,
           CASE WHEN list_dot_product(q.qv, q.qv) = 0 OR list_dot_product(r.embedding::DOUBLE[], r.embedding::DOUBLE[]) = 0
                THEN 0.0
                ELSE list_dot_product(q.qv, r.embedding::DOUBLE[])
                     / (sqrt(list_dot_product(q.qv, q.qv)) * sqrt(list_dot_product(r.embedding::DOUBLE[], r.embedding::DOUBLE[])))
           END AS sim_score
    FROM forms f JOIN qv q ON q.query_text = f.query_text, catalog_rows r
), pool AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id
                                     ORDER BY sim_score DESC, review_seq, product_name, brand_name, price_usd) AS pool_rank
        FROM scored) WHERE pool_rank <= 100
), f AS (
    SELECT *, len(terms) > 0 AS has_terms,
           CASE WHEN len(terms) = 0 THEN true
                ELSE len(list_filter(terms, lambda x: len(list_filter(ingredient_list, lambda y: contains(y, x))) > 0)) > 0
           END AS matched
    FROM pool
), g AS (
    SELECT *, bool_or(matched) OVER (PARTITION BY request_id) AS any_match FROM f
), kept AS (
    SELECT *, 0.4 * sim_score + 0.3 * sentiment_score_norm + 0.2 * rating_norm + 0.1 * recommend_norm AS total_score
    FROM g
    WHERE (matched OR (has_terms AND NOT any_match)) AND sentiment_score_norm IS NOT NULL AND rating_norm IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_score DESC, pool_rank) AS rank FROM kept
), top3 AS (
    SELECT request_id, rank::INTEGER AS rank, product_name, concerns, ingredient_list, false AS no_match
    FROM ranked WHERE rank <= 3
)
SELECT * FROM top3
UNION ALL
SELECT request_id, NULL::INTEGER, NULL::VARCHAR, NULL::VARCHAR[], NULL::VARCHAR[], true
FROM forms WHERE request_id NOT IN (SELECT request_id FROM top3)
