-- The full catalog: one row per kept review row with scores, tokens, concerns and embedding.
SELECT review_seq, product_id, product_name, brand_name, ingredients, price_usd, primary_category, skin_type,
       highlights, review_title, is_recommended, rating, review_sentiment, sentiment_score_norm, rating_norm,
       recommend_norm, ingredient_list, concerns, embedding
FROM catalog_rows
