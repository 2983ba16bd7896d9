-- One row per item and character of its cleaned name, with its 1-based position.
WITH items AS (
    SELECT goods_id, goods_category, item_name, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
),
d AS (SELECT DISTINCT goods_id, goods_category, clean_name FROM items WHERE clean_name <> '')
SELECT goods_id, goods_category, i::BIGINT AS position, substr(clean_name, i, 1) AS name
FROM (SELECT *, unnest(generate_series(1, length(clean_name))) AS i FROM d)
