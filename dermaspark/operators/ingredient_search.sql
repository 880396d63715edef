-- First three catalog rows, in catalog order, with a token containing 'niacinamide'.
WITH rows AS (
    SELECT b.review_seq, b.product_name, b.brand_name, b.skin_type, c.concerns, b.ingredients, b.price_usd,
           k.ingredient_list
    FROM base_catalog b
    JOIN tokenize_ingredients k ON k.ingredients = b.ingredients
    JOIN tag_concerns c ON c.ingredients = b.ingredients
    WHERE len(list_filter(k.ingredient_list, lambda x: contains(x, 'niacinamide'))) > 0
)
SELECT row_number() OVER (ORDER BY review_seq, product_name, brand_name, price_usd)::INTEGER AS rank,
       review_seq, product_name, brand_name, skin_type, concerns, ingredients, price_usd
FROM rows
ORDER BY review_seq, product_name, brand_name, price_usd
LIMIT 3
