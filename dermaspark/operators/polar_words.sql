-- Positive words of recommended reviews' titles and negative words of the others.
WITH ws AS (
    SELECT '\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}' AS c
), words AS (
    SELECT r.review_seq, r.is_recommended,
           unnest(string_split(trim(regexp_replace(regexp_replace(lower(r.review_title), '[^a-z' || ws.c || ']', '', 'g'),
                                                   '[' || ws.c || ']+', ' ', 'g')), ' ')) AS word
    FROM catalog_rows r, ws
), lex AS (
    SELECT token, max(valence) AS v FROM lexicon WHERE kind = 'word' GROUP BY token
), scored AS (
    SELECT w.review_seq, w.is_recommended, w.word,
           coalesce(l.v, 0) / sqrt(coalesce(l.v, 0) * coalesce(l.v, 0) + 15) AS s
    FROM words w LEFT JOIN lex l ON l.token = w.word
    WHERE w.word <> ''
)
SELECT review_seq, CASE WHEN is_recommended = 1 THEN 'positive' ELSE 'negative' END AS polarity, word
FROM scored
WHERE (is_recommended = 1 AND s > 0.05) OR (is_recommended = 0 AND s < -0.05)
