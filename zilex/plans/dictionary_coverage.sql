-- Catalogue characters that equal no dictionary token, with their counts.
WITH lines AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
    FROM dict_lines
),
toks AS (
    SELECT file_name, unnest(CASE WHEN regexp_matches(v, '^ +$') THEN []::VARCHAR[]
                                  ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END) AS name
    FROM lines
),
items AS (
    SELECT regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
),
chars AS (SELECT unnest(string_split(clean_name, '')) AS name FROM items WHERE clean_name <> ''),
cc AS (SELECT name, count(*)::BIGINT AS counts FROM chars GROUP BY name)
SELECT name, counts FROM cc WHERE name NOT IN (SELECT name FROM toks)
