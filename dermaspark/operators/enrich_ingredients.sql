-- Catalog rows with ingredient tokens, concern tags and concern embedding.
SELECT review_seq, product_id, ingredients, ingredient_list, concerns, embedding FROM catalog_rows
