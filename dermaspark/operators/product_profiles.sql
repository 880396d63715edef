-- One browsing row per catalog product.
WITH c AS (
    SELECT product_id, list_sort(list_distinct(flatten(list(concerns)))) AS concerns FROM catalog_rows GROUP BY product_id
)
SELECT f.product_id, f.product_name, f.brand_name, f.skin_type, c.concerns, m.avg_sentiment, m.avg_rating,
       m.recommend_ratio, m.n_rows, s.sentiment_score_norm, s.rating_norm, s.recommend_norm
FROM product_first_attributes f
JOIN c ON c.product_id = f.product_id
JOIN product_means m ON m.product_id = f.product_id
JOIN product_scores s ON s.product_id = f.product_id
