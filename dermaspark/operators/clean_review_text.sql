-- Review titles as lowercase ASCII letters and single spaces.
WITH ws AS (
    SELECT '\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}' AS c
)
SELECT DISTINCT review_seq, review_title,
       coalesce(trim(regexp_replace(regexp_replace(lower(review_title), '[^a-z' || ws.c || ']', '', 'g'),
                                    '[' || ws.c || ']+', ' ', 'g')), '') AS clean_title
FROM reviews, ws
