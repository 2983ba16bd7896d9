-- Pinyin of every catalogue item name with each syllable capitalized and a space
-- after each converted character except the name's last.
WITH items AS (SELECT DISTINCT goods_id, item_name FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL),
r AS (
    SELECT ch, upper(substr(readings[1], 1, 1)) || substr(readings[1], 2) AS rd
    FROM readings WHERE len(readings) > 0 AND readings[1] IS NOT NULL
),
c AS (
    SELECT goods_id, length(item_name) AS n, unnest(generate_series(1, length(item_name))) AS i, item_name
    FROM items
),
p AS (
    SELECT c.goods_id,
           string_agg(CASE WHEN r.rd IS NOT NULL AND unicode(substr(c.item_name, c.i, 1)) > 128
                                AND unicode(substr(c.item_name, c.i, 1)) <= 65535
                           THEN r.rd || CASE WHEN c.i = c.n THEN '' ELSE ' ' END
                           ELSE substr(c.item_name, c.i, 1) END, '' ORDER BY c.i) AS raw
    FROM c LEFT JOIN r ON r.ch = substr(c.item_name, c.i, 1)
    GROUP BY c.goods_id
)
SELECT i.goods_id, regexp_replace(coalesce(p.raw, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pin_yin
FROM items i LEFT JOIN p USING (goods_id)
