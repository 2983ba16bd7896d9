-- The 50 most frequent tokens over all items, ties by name; the empty token is
-- ranked and dropped after the cut.
WITH items AS (
    SELECT regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL
),
tokens AS (
    SELECT unnest(CASE WHEN clean_name = '' THEN [''] ELSE string_split(clean_name, '') END) AS name
    FROM items
),
counted AS (SELECT name, count(*)::BIGINT AS counts FROM tokens GROUP BY name),
ranked AS (SELECT *, row_number() OVER (ORDER BY counts DESC, name) AS rk FROM counted)
SELECT name, counts FROM ranked WHERE rk <= 50 AND name <> ''
