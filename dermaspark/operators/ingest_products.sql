-- The product export as typed rows, NaN read as missing.
SELECT product_id, product_name, brand_name, ingredients,
       CASE WHEN (price_usd::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd,
       primary_category, secondary_category, highlights,
       CASE WHEN (rating::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE rating END AS rating,
       loves_count, size, updated_at::TIMESTAMP AS updated_at
FROM products
