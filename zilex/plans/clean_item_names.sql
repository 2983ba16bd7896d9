-- Every catalogue item once, with its name reduced to the kept Han range.
WITH items AS (
    SELECT goods_id, goods_category, item_name, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
)
SELECT DISTINCT goods_id, goods_category, clean_name, length(clean_name)::BIGINT AS han_len FROM items
