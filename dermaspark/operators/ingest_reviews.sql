-- The review export as typed rows, NaN read as missing.
SELECT review_seq, author_id, product_id, product_name,
       CASE WHEN (price_usd::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd,
       CASE WHEN (rating::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE rating END AS rating,
       CASE WHEN (is_recommended::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE is_recommended END AS is_recommended,
       CASE WHEN (helpfulness::VARCHAR IN ('nan', '-nan')) THEN NULL ELSE helpfulness END AS helpfulness,
       skin_type, review_title, review_text, submission_time::TIMESTAMP AS submission_time, shard
FROM reviews
