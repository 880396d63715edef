-- Top 200 polar words per polarity, stop words removed.
WITH c AS (
    SELECT polarity, word, count(*) AS occurrences FROM polar_words
    WHERE word NOT IN (SELECT token FROM lexicon WHERE kind = 'stop')
    GROUP BY polarity, word
), r AS (
    SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY occurrences DESC, word) AS rank FROM c
)
SELECT polarity, word, occurrences, rank::INTEGER AS rank FROM r WHERE rank <= 200
