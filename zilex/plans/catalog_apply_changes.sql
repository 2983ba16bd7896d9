SELECT goods_id, item_name, goods_category, dict_type, created_at, updated_at
FROM goods
WHERE goods_id NOT IN (SELECT goods_id FROM goods_changes)
UNION ALL
SELECT goods_id, item_name, goods_category, dict_type, created_at, updated_at
FROM goods_changes
QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY change_no DESC) = 1
