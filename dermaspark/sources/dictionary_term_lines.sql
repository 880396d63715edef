-- Dictionary lines classified: trimmed text, header concern, term, and the
-- section open at the line (the last header at or before it in its file).
WITH l AS (
    SELECT source_file, line_no, line,
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM dictionary_lines
), c AS (
    SELECT *,
           CASE WHEN starts_with(t, '=== ') AND ends_with(t, ' ===')
                THEN lower(trim(replace(t, '===', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
           END AS header,
           CASE WHEN starts_with(t, '- ')
                THEN lower(trim(substr(t, 3), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
           END AS term
    FROM l
)
SELECT *, last_value(header IGNORE NULLS) OVER (
              PARTITION BY source_file ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
FROM c
