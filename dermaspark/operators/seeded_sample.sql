-- Three example rows chosen by md5('42:' || review_seq).
SELECT row_number() OVER (ORDER BY md5('42:' || review_seq::VARCHAR), product_name, brand_name, price_usd)::INTEGER
           AS sample_no,
       review_seq, product_name, brand_name, skin_type, concerns, ingredients, price_usd
FROM catalog_rows
ORDER BY md5('42:' || review_seq::VARCHAR), product_name, brand_name, price_usd
LIMIT 3
