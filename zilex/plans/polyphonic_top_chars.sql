-- Global (category 0) and per-category top characters with two or more readings.
WITH items AS (
    SELECT goods_category, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
),
tokens AS (
    SELECT goods_category, unnest(CASE WHEN clean_name = '' THEN [''] ELSE string_split(clean_name, '') END) AS name
    FROM items
),
cat AS (SELECT goods_category, name, count(*)::BIGINT AS counts FROM tokens WHERE goods_category BETWEEN 1 AND 45 GROUP BY ALL),
allc AS (SELECT 0::BIGINT AS goods_category, name, count(*)::BIGINT AS counts FROM tokens GROUP BY name),
ctop AS (
    SELECT goods_category, name, counts
    FROM (SELECT *, row_number() OVER (PARTITION BY goods_category ORDER BY counts DESC, name) AS rk FROM cat)
    WHERE rk <= 50 AND name <> ''
),
gtop AS (
    SELECT goods_category, name, counts
    FROM (SELECT *, row_number() OVER (ORDER BY counts DESC, name) AS rk FROM allc)
    WHERE rk <= 50 AND name <> ''
)
SELECT t.goods_category, t.name, t.counts, r.readings
FROM (SELECT * FROM gtop UNION ALL SELECT * FROM ctop) t JOIN readings r ON r.ch = t.name
WHERE len(r.readings) >= 2
