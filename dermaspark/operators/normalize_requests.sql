-- JSON and form requests in one shape: trimmed skin type and ordered lists of
-- trimmed, lowercased, non-empty terms (repeats kept).
WITH api AS (
    SELECT DISTINCT request_id, skin_type, concerns, ingredients FROM requests
), ws AS (
    SELECT '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$' AS edge
)
SELECT 'api' AS channel, request_id,
       coalesce(regexp_replace(skin_type, ws.edge, '', 'g'), '') AS skin_type,
       coalesce(list_filter(list_transform(concerns, lambda x: lower(regexp_replace(x, ws.edge, '', 'g'))),
                            lambda x: x IS NOT NULL AND x <> ''), []) AS concerns,
       coalesce(list_filter(list_transform(ingredients, lambda x: lower(regexp_replace(x, ws.edge, '', 'g'))),
                            lambda x: x IS NOT NULL AND x <> ''), []) AS ingredients
FROM api, ws
UNION ALL
SELECT 'form' AS channel, request_id,
       coalesce(regexp_replace(skin_type, ws.edge, '', 'g'), '') AS skin_type,
       coalesce(list_filter(list_transform(string_split(concerns, ','), lambda x: lower(regexp_replace(x, ws.edge, '', 'g'))),
                            lambda x: x IS NOT NULL AND x <> ''), []) AS concerns,
       coalesce(list_filter(list_transform(string_split(ingredients, ','), lambda x: lower(regexp_replace(x, ws.edge, '', 'g'))),
                            lambda x: x IS NOT NULL AND x <> ''), []) AS ingredients
FROM form_requests, ws
