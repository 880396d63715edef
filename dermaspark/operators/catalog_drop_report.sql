-- Review rows lost at each catalog cleaning stage, and the rows kept.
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
    SELECT p.product_id IS NOT NULL AS matched,
           coalesce(r.product_name, p.product_name) AS product_name, p.brand_name, p.ingredients,
           coalesce(r.price_usd, p.price_usd) AS price_usd, p.primary_category, r.skin_type, p.highlights,
           r.review_title, r.is_recommended, coalesce(r.rating, p.rating) AS rating
    FROM r LEFT JOIN p ON r.product_id = p.product_id
), staged AS (
    SELECT CASE
             WHEN NOT matched THEN 'no_product'
             WHEN NOT coalesce(contains(lower(primary_category), 'skincare'), false) THEN 'category'
             WHEN product_name IS NULL OR brand_name IS NULL OR ingredients IS NULL OR price_usd IS NULL
               OR skin_type IS NULL OR highlights IS NULL OR review_title IS NULL
               OR is_recommended IS NULL OR rating IS NULL THEN 'incomplete'
             ELSE 'kept' END AS stage
    FROM j
), stages(stage) AS (VALUES ('no_product'), ('category'), ('incomplete'), ('kept'))
SELECT s.stage, count(x.stage)::BIGINT AS rows
FROM stages s LEFT JOIN staged x ON x.stage = s.stage
GROUP BY s.stage
