-- Ordered cleaned ingredient tokens per distinct raw ingredient text.
WITH texts AS (
    SELECT DISTINCT ingredients FROM products WHERE ingredients IS NOT NULL
), spaced AS (
    SELECT ingredients,
           regexp_replace(
               regexp_replace(lower(ingredients), '\([^\n]*?\)', '', 'g'),
               '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+',
               ' ', 'g') AS s
    FROM texts
)
SELECT ingredients,
       list_transform(list_filter(list_transform(string_split(s, ','), lambda x: trim(x)), lambda x: x <> ''),
                      lambda x: regexp_replace(x, '[^a-z0-9 ]', '', 'g')) AS ingredient_list
FROM spaced
