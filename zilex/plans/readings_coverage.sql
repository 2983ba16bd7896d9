-- Catalogue characters without a usable reading, and why.
WITH items AS (
    SELECT goods_category, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
),
chars AS (SELECT unnest(string_split(clean_name, '')) AS name FROM items WHERE clean_name <> ''),
cc AS (SELECT name, count(*)::BIGINT AS counts FROM chars GROUP BY name)
SELECT cc.name, cc.counts,
       CASE WHEN r.ch IS NULL THEN 'no_row' WHEN r.readings IS NULL THEN 'null' ELSE 'empty' END AS reason
FROM cc LEFT JOIN readings r ON r.ch = cc.name
WHERE r.ch IS NULL OR r.readings IS NULL OR len(r.readings) = 0
