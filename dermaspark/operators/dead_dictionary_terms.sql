-- Dictionary terms inside no token of any catalog product.
WITH tokens AS (
    SELECT DISTINCT unnest(k.ingredient_list) AS token
    FROM (SELECT DISTINCT ingredients FROM base_catalog) b JOIN tokenize_ingredients k ON k.ingredients = b.ingredients
)
SELECT d.term, d.concern, regexp_matches(d.term, '[^a-z0-9 ]') AS has_punctuation
FROM parse_dictionary d
WHERE NOT EXISTS (SELECT 1 FROM tokens t WHERE t.token <> '' AND contains(t.token, d.term))
