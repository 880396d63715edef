-- Per JSON request and distinct term: the first three catalog rows containing it, or one empty row.
WITH rt AS (
    SELECT DISTINCT request_id, unnest(ingredients) AS term FROM normalize_requests WHERE channel = 'api'
), terms AS (
    SELECT DISTINCT term FROM rt
), hits AS (
    SELECT t.term, r.review_seq, r.product_name, r.brand_name, r.skin_type, r.concerns, r.ingredients, r.price_usd,
           row_number() OVER (PARTITION BY t.term ORDER BY r.review_seq, r.product_name, r.brand_name, r.price_usd) AS rank
    FROM terms t JOIN catalog_rows r
      ON len(list_filter(r.ingredient_list, lambda x: contains(x, t.term))) > 0
)
SELECT rt.request_id, rt.term, h.rank::INTEGER AS rank, h.review_seq, h.product_name, h.brand_name, h.skin_type,
       h.concerns, h.ingredients, h.price_usd
FROM rt LEFT JOIN (SELECT * FROM hits WHERE rank <= 3) h ON h.term = rt.term
