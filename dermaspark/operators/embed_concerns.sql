-- 512-bucket hashed bag of words of each concern text.
WITH w AS (
    SELECT concern_text,
           list_transform(regexp_extract_all(lower(concern_text), '[a-z0-9]+'),
                          lambda x: (('0x' || substr(md5(x), 1, 8))::UBIGINT % 512)::INTEGER) AS buckets
    FROM concern_text
)
SELECT concern_text,
       list_transform(range(512), lambda i: len(list_filter(buckets, lambda b: b = i))::FLOAT) AS embedding
FROM w
