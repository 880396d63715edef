-- Non-empty dictionary lines the parser ignores, with the reason.
SELECT source_file, line_no, line,
       CASE WHEN starts_with(t, '- ') AND section IS NULL THEN 'no_section'
            WHEN starts_with(t, '===') THEN 'bad_header'
            WHEN starts_with(t, '-') THEN 'term_format'
            ELSE 'other' END AS reason
FROM dictionary_term_lines
WHERE header IS NULL AND NOT (term IS NOT NULL AND section IS NOT NULL) AND t <> ''
