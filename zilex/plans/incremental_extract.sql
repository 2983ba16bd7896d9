-- Every catalogue item once, with its change time (the later of creation and update).
SELECT DISTINCT goods_id, item_name, goods_category,
       CASE WHEN updated_at IS NULL OR updated_at < created_at THEN created_at ELSE updated_at END AS change_time
FROM goods
WHERE dict_type = '100203' AND item_name IS NOT NULL
