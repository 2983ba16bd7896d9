-- Adjacent character pairs of cleaned item names per category 1-45.
WITH items AS (
    SELECT goods_id, goods_category, item_name, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
),
p AS (
    SELECT goods_category, clean_name, unnest(generate_series(1, length(clean_name) - 1)) AS i
    FROM items WHERE goods_category BETWEEN 1 AND 45 AND length(clean_name) >= 2
)
SELECT goods_category, substr(clean_name, i, 2) AS name, count(*)::BIGINT AS counts FROM p GROUP BY ALL
