-- Term -> concern from sectioned dictionary lines; the last occurrence wins.
WITH l AS (
    SELECT source_file, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM dictionary_lines
), c AS (
    SELECT source_file, line_no, t,
           CASE WHEN starts_with(t, '=== ') AND ends_with(t, ' ===')
                THEN lower(trim(replace(t, '===', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
           END AS header
    FROM l
), s AS (
    SELECT *, last_value(header IGNORE NULLS) OVER (
                  PARTITION BY source_file ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
    FROM c
), terms AS (
    SELECT lower(trim(substr(t, 3), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS term,
           section AS concern, source_file, line_no
    FROM s
    WHERE starts_with(t, '- ') AND section IS NOT NULL
)
SELECT term, arg_max(concern, (source_file, line_no)) AS concern
FROM terms
GROUP BY term
