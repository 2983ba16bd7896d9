-- Per category 1-45: items, distinct items, items without Han, Han characters, distinct characters.
WITH items AS (
    SELECT goods_id, goods_category, item_name, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
),
s AS (SELECT * FROM items WHERE goods_category BETWEEN 1 AND 45),
chars AS (SELECT goods_category, unnest(string_split(clean_name, '')) AS ch FROM s WHERE clean_name <> ''),
dc AS (SELECT goods_category, count(DISTINCT ch)::BIGINT AS distinct_chars FROM chars GROUP BY ALL)
SELECT s.goods_category, count(*)::BIGINT AS items, count(DISTINCT goods_id)::BIGINT AS distinct_items,
       count(*) FILTER (WHERE clean_name = '')::BIGINT AS no_han_items,
       sum(length(clean_name))::BIGINT AS han_chars,
       coalesce(any_value(dc.distinct_chars), 0)::BIGINT AS distinct_chars
FROM s LEFT JOIN dc USING (goods_category)
GROUP BY s.goods_category
