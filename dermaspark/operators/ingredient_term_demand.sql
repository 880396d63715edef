-- Requests asking for each term, and the catalog rows and products that contain it.
WITH asked AS (
    SELECT DISTINCT channel, request_id, unnest(ingredients) AS term FROM normalize_requests
), demand AS (
    SELECT term, count(*) AS requests FROM asked GROUP BY term
), supply AS (
    SELECT d.term, count(r.review_seq) AS catalog_rows, count(DISTINCT r.product_id) AS products
    FROM demand d LEFT JOIN catalog_rows r ON len(list_filter(r.ingredient_list, lambda x: contains(x, d.term))) > 0
    GROUP BY d.term
)
SELECT d.term, d.requests, s.catalog_rows, s.products FROM demand d JOIN supply s ON s.term = d.term
