-- The character at positions 2, 3 and 4 of cleaned item names, per category 1-45.
WITH items AS (
    SELECT goods_category, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL AND goods_category BETWEEN 1 AND 45
)
SELECT goods_category, p::BIGINT AS position, substr(clean_name, p, 1) AS name, count(*)::BIGINT AS counts
FROM items, (VALUES (2), (3), (4)) AS t(p)
GROUP BY goods_category, p, substr(clean_name, p, 1)
