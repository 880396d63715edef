-- The embedded text of each distinct concern set: ['a', 'b'].
SELECT DISTINCT concerns,
       '[' || array_to_string(list_transform(concerns, lambda c: '''' || c || ''''), ', ') || ']' AS concern_text
FROM tag_concerns
