-- Min-max norms of the product means; a constant mean gives 0.
WITH b AS (
    SELECT min(avg_sentiment) AS ls, max(avg_sentiment) AS hs, min(avg_rating) AS lr, max(avg_rating) AS hr,
           min(recommend_ratio) AS lc, max(recommend_ratio) AS hc
    FROM product_means
)
SELECT product_id,
       CASE WHEN hs = ls THEN 0.0 ELSE (avg_sentiment - ls) / (hs - ls) END AS sentiment_score_norm,
       CASE WHEN hr = lr THEN 0.0 ELSE (avg_rating - lr) / (hr - lr) END AS rating_norm,
       CASE WHEN hc = lc THEN 0.0 ELSE (recommend_ratio - lc) / (hc - lc) END AS recommend_norm
FROM product_means, b
