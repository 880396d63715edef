-- Catalog rows whose review rating is at least 4.
SELECT review_seq, product_id, product_name, rating FROM base_catalog WHERE rating >= 4
