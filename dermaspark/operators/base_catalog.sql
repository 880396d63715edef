-- Review rows joined to every product row of the same id, review values filled
-- from the product, skincare and complete rows only.
WITH p AS (
    SELECT product_id, product_name, brand_name, ingredients,
           CASE WHEN (price_usd::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd,
           primary_category, highlights,
           CASE WHEN (rating::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE rating END AS rating
    FROM products
), r AS (
    SELECT review_seq, product_id, product_name,
           CASE WHEN (price_usd::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd,
           skin_type, review_title,
           CASE WHEN (is_recommended::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE is_recommended END AS is_recommended,
           CASE WHEN (rating::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE rating END AS rating
    FROM reviews
), j AS (
    SELECT r.review_seq, r.product_id,
           coalesce(r.product_name, p.product_name) AS product_name, p.brand_name, p.ingredients,
           coalesce(r.price_usd, p.price_usd) AS price_usd, p.primary_category, r.skin_type, p.highlights,
           r.review_title, r.is_recommended, coalesce(r.rating, p.rating) AS rating
    FROM r JOIN p ON r.product_id = p.product_id
)
SELECT * FROM j
WHERE contains(lower(primary_category), 'skincare')
  AND product_id IS NOT NULL AND product_name IS NOT NULL AND brand_name IS NOT NULL
  AND ingredients IS NOT NULL AND price_usd IS NOT NULL AND primary_category IS NOT NULL
  AND skin_type IS NOT NULL AND highlights IS NOT NULL AND review_title IS NOT NULL
  AND is_recommended IS NOT NULL AND rating IS NOT NULL
