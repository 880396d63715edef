-- Terms filed under two or more distinct concerns, with the concern that wins.
SELECT term,
       list_sort(list_distinct(list(section))) AS concerns,
       count(*) AS occurrences,
       arg_max(section, (source_file, line_no)) AS winner
FROM dictionary_term_lines
WHERE term IS NOT NULL AND section IS NOT NULL
GROUP BY term
HAVING count(DISTINCT section) >= 2
