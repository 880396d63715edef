-- Products and catalog rows tagged with each concern.
WITH x AS (SELECT product_id, unnest(concerns) AS concern FROM catalog_rows)
SELECT concern, count(DISTINCT product_id) AS products, count(*) AS catalog_rows FROM x GROUP BY concern
