-- Every JSON request scored against every catalog row by cosine, first 100 kept.
WITH qe AS (
    SELECT q.request_id, e.embedding::DOUBLE[] AS qv
    FROM query_text q JOIN embed_queries e ON e.query_text = q.query_text
), scored AS (
    SELECT qe.request_id, r.*,
           CASE WHEN list_dot_product(qv, qv) = 0 OR list_dot_product(r.embedding::DOUBLE[], r.embedding::DOUBLE[]) = 0
                THEN 0.0
                ELSE list_dot_product(qv, r.embedding::DOUBLE[])
                     / (sqrt(list_dot_product(qv, qv)) * sqrt(list_dot_product(r.embedding::DOUBLE[], r.embedding::DOUBLE[])))
           END AS sim_score
    FROM qe, catalog_rows r
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY round(sim_score, 12) DESC, review_seq, product_name, brand_name, price_usd) AS pool_rank
    FROM scored
)
SELECT * FROM ranked WHERE pool_rank <= 100
