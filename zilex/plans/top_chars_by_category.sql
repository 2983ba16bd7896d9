-- The 50 most frequent tokens per category 1-45; the empty token may take a slot.
WITH items AS (
    SELECT goods_category, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL AND goods_category BETWEEN 1 AND 45
),
tokens AS (
    SELECT goods_category,
           unnest(CASE WHEN clean_name = '' THEN [''] ELSE string_split(clean_name, '') END) AS name
    FROM items
),
counted AS (SELECT goods_category, name, count(*)::BIGINT AS counts FROM tokens GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY goods_category ORDER BY counts DESC, name) AS rk
    FROM counted
)
SELECT goods_category, name, counts FROM ranked WHERE rk <= 50 AND name <> ''
