-- Sorted concern set per distinct ingredient text: concerns with a dictionary
-- term inside any token, else ['unknown'].
WITH tokens AS (
    SELECT DISTINCT ingredients, unnest(ingredient_list) AS token FROM tokenize_ingredients
), hits AS (
    SELECT t.ingredients, d.concern
    FROM tokens t JOIN parse_dictionary d ON t.token <> '' AND contains(t.token, d.term)
)
SELECT k.ingredients,
       coalesce((SELECT list_sort(list_distinct(list(h.concern))) FROM hits h WHERE h.ingredients = k.ingredients),
                ['unknown']) AS concerns
FROM tokenize_ingredients k
