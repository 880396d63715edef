-- The 100 catalog rows most similar to each JSON request's query.
SELECT request_id, pool_rank::INTEGER AS pool_rank, review_seq, product_id, product_name, sim_score
FROM pool_rows
