-- Catalog rows with title sentiment and their product's norms.
SELECT review_seq, product_id, review_title, rating, is_recommended, review_sentiment, sentiment_score_norm,
       rating_norm, recommend_norm
FROM catalog_rows
