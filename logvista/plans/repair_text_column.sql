-- Note titles read as doubly encoded =XX byte pairs: the UTF-8 hex, the decoded text and a validity flag.
, repair_tokens AS (
    SELECT note_id, title,
           list_filter(string_split(replace(regexp_replace(title,
               '^[\s\p{Z}\x{85}\x{0B}\x{FEFF}]+|[\s\p{Z}\x{85}\x{0B}\x{FEFF}]+$', '', 'g'), chr(10), ''), '='),
               lambda t: t <> '') AS tokens
    FROM notes
), repair_pieces AS (
    SELECT *, list_transform(range(len(tokens) // 2), lambda i:
                  CASE WHEN tokens[2 * i + 1] = 'C2' THEN tokens[2 * i + 2]
                       WHEN tokens[2 * i + 1] = 'C3' AND starts_with(tokens[2 * i + 2], 'A')
                       THEN 'E' || substr(tokens[2 * i + 2], 2, 1) END) AS pieces
    FROM repair_tokens
), repair_checked AS (
    SELECT *,
        len(tokens) >= 2 AND len(tokens) % 2 = 0
            AND list_bool_and(list_transform(pieces, lambda p: p IS NOT NULL))
            AND list_bool_and(list_transform(tokens, lambda t: regexp_full_match(t, '[0-9A-Fa-f]{2}'))) AS rules_ok
    FROM repair_pieces
), repair_decoded AS (
    SELECT *, CASE WHEN rules_ok THEN upper(array_to_string(pieces, '')) END AS hx,
              CASE WHEN rules_ok THEN try(decode(unhex(upper(array_to_string(pieces, ''))))) END AS text
    FROM repair_checked
)
SELECT note_id, title,
       CASE WHEN text IS NOT NULL THEN hx END AS utf8_hex,
       text AS repaired,
       text IS NOT NULL AS ok
FROM repair_decoded
