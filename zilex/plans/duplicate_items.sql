-- goods_ids stored in two or more rows.
SELECT goods_id, count(*)::BIGINT AS copies FROM goods GROUP BY goods_id HAVING count(*) >= 2
