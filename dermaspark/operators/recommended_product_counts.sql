-- How often each product is recommended and ranked first.
SELECT product_id, count(DISTINCT request_id) AS requests,
       count(DISTINCT CASE WHEN rank = 1 THEN request_id END) AS top_rank, count(*) AS rows
FROM recommend GROUP BY product_id
