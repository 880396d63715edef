-- Per catalog product: mean title sentiment, rating and recommend ratio.
SELECT b.product_id, avg(s.review_sentiment) AS avg_sentiment, avg(b.rating) AS avg_rating,
       avg(b.is_recommended) AS recommend_ratio, count(*) AS n_rows
FROM base_catalog b JOIN review_sentiment s ON s.review_seq = b.review_seq
GROUP BY b.product_id
