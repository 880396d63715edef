-- 512-bucket hashed bag of words of each distinct query text.
WITH w AS (
    SELECT DISTINCT query_text,
           list_transform(regexp_extract_all(lower(query_text), '[a-z0-9]+'),
                          lambda x: (('0x' || substr(md5(x), 1, 8))::UBIGINT % 512)::INTEGER) AS buckets
    FROM query_text
)
SELECT query_text,
       list_transform(range(512), lambda i: len(list_filter(buckets, lambda b: b = i))::FLOAT) AS embedding
FROM w
