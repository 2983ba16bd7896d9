-- The catalogue snapshot: name and category of every item row, repeats kept.
SELECT item_name, goods_category FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
