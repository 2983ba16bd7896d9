-- Occurrences of every Han character (and of the empty token of names without one)
-- in the names of catalogue items of all categories.
WITH items AS (
    SELECT regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL
),
tokens AS (
    SELECT unnest(CASE WHEN clean_name = '' THEN [''] ELSE string_split(clean_name, '') END) AS name
    FROM items
)
SELECT name, count(*)::BIGINT AS counts
FROM tokens
GROUP BY name
