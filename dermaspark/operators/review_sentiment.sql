-- Lexicon compound sentiment of every distinct review title (see sentiment.py
-- for the rules); NULL or blank titles score 0.
WITH ws AS (
    SELECT '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+' AS run
), lex AS (
    SELECT token,
           max(CASE WHEN kind = 'word' THEN valence END) AS word_valence,
           max(CASE WHEN kind = 'booster' THEN valence END) AS booster,
           bool_or(kind = 'negation') AS negation
    FROM lexicon GROUP BY token
), titles AS (
    SELECT DISTINCT review_seq, review_title FROM reviews
), toks AS (
    SELECT review_seq, review_title,
           list_filter(regexp_split_to_array(review_title, ws.run), lambda x: x <> '') AS raw
    FROM titles, ws
    WHERE review_title IS NOT NULL
), looked AS (
    SELECT *, list_transform(raw, lambda x: lower(regexp_replace(x, '^[!?.,;:''"()]+|[!?.,;:''"()]+$', '', 'g'))) AS lk
    FROM toks
), exploded AS (
    SELECT review_seq, review_title, coalesce(list_position(lk, 'but'), 0) - 1 AS but_at,
           upper(review_title) <> review_title AS has_lower,
           unnest(raw) AS raw_tok, unnest(lk) AS tok, generate_subscripts(raw, 1) - 1 AS pos
    FROM looked
), joined AS (
    SELECT e.*, l.word_valence, l.booster, coalesce(l.negation, false) AS negation
    FROM exploded e LEFT JOIN lex l ON l.token = e.tok
), ctx AS (
    SELECT *,
           coalesce(lag(booster, 1) OVER w, 0) AS b1, coalesce(lag(booster, 2) OVER w, 0) AS b2,
           coalesce(lag(booster, 3) OVER w, 0) AS b3,
           coalesce(lag(negation, 1) OVER w, false) AS n1, coalesce(lag(negation, 2) OVER w, false) AS n2,
           coalesce(lag(negation, 3) OVER w, false) AS n3,
           sign(word_valence) AS s
    FROM joined
    WINDOW w AS (PARTITION BY review_seq ORDER BY pos)
), own AS (
    SELECT *, word_valence + CASE WHEN upper(raw_tok) = raw_tok AND lower(raw_tok) <> raw_tok AND has_lower
                                  THEN 0.733 * s ELSE 0 END AS v
    FROM ctx WHERE word_valence IS NOT NULL
), near1 AS (
    SELECT * REPLACE ((v + sign(v) * b1) * CASE WHEN n1 THEN -0.74 ELSE 1 END AS v) FROM own
), near2 AS (
    SELECT * REPLACE ((v + sign(v) * b2 * 0.95) * CASE WHEN n2 THEN -0.74 ELSE 1 END AS v) FROM near1
), near3 AS (
    SELECT * REPLACE ((v + sign(v) * b3 * 0.9) * CASE WHEN n3 THEN -0.74 ELSE 1 END AS v) FROM near2
), contrib AS (
    SELECT review_seq,
           v * CASE WHEN but_at >= 0 AND pos < but_at THEN 0.5 WHEN but_at >= 0 AND pos > but_at THEN 1.5 ELSE 1 END AS c
    FROM near3
), sums AS (
    SELECT review_seq, sum(c) AS s FROM contrib GROUP BY review_seq
), scored AS (
    SELECT t.review_seq, t.review_title, coalesce(x.s, 0) AS s,
           least(length(t.review_title) - length(replace(t.review_title, '!', '')), 4) * 0.292 AS bangs,
           length(t.review_title) - length(replace(t.review_title, '?', '')) AS q
    FROM titles t LEFT JOIN sums x ON x.review_seq = t.review_seq
), boosted AS (
    SELECT review_seq,
           CASE WHEN s <> 0 THEN s + sign(s) * (bangs + CASE WHEN q > 3 THEN 0.96 WHEN q > 1 THEN q * 0.18 ELSE 0 END)
                ELSE 0 END AS s
    FROM scored
)
SELECT review_seq, coalesce(round(s / sqrt(s * s + 15), 4), 0.0) AS review_sentiment FROM boosted
