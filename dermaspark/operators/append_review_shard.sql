-- Catalog columns that a shard append must reproduce exactly.
SELECT review_seq, product_id, review_sentiment, sentiment_score_norm, rating_norm, recommend_norm, concerns
FROM catalog_rows
