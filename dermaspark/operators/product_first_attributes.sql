-- Name, brand and skin type of each catalog product's first row in review order.
SELECT product_id,
       arg_min(product_name, (review_seq, product_name, brand_name, skin_type)) AS product_name,
       arg_min(brand_name, (review_seq, product_name, brand_name, skin_type)) AS brand_name,
       arg_min(skin_type, (review_seq, product_name, brand_name, skin_type)) AS skin_type
FROM base_catalog
GROUP BY product_id
