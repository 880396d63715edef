-- Catalog rows with their sentiment, product norms, tokens, concerns and embedding.
SELECT b.*, s.review_sentiment, n.sentiment_score_norm, n.rating_norm, n.recommend_norm,
       k.ingredient_list, c.concerns, e.embedding
FROM base_catalog b
JOIN review_sentiment s ON s.review_seq = b.review_seq
JOIN product_scores n ON n.product_id = b.product_id
JOIN tokenize_ingredients k ON k.ingredients = b.ingredients
JOIN tag_concerns c ON c.ingredients = b.ingredients
JOIN concern_text t ON t.concerns = c.concerns
JOIN embed_concerns e ON e.concern_text = t.concern_text
