-- The 50 most frequent tokens per category 1-45 and position 2, 3, 4.
WITH items AS (
    SELECT goods_category, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL AND goods_category BETWEEN 1 AND 45
),
counted AS (
    SELECT goods_category, p::BIGINT AS position, substr(clean_name, p, 1) AS name, count(*)::BIGINT AS counts
    FROM items, (VALUES (2), (3), (4)) AS t(p)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY goods_category, position ORDER BY counts DESC, name) AS rk
    FROM counted
)
SELECT goods_category, position, name, counts FROM ranked WHERE rk <= 50 AND name <> ''
