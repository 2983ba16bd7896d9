-- The 50 most frequent tokens at each of positions 2, 3 and 4 over all items.
WITH items AS (
    SELECT regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL
),
counted AS (
    SELECT p::BIGINT AS position, substr(clean_name, p, 1) AS name, count(*)::BIGINT AS counts
    FROM items, (VALUES (2), (3), (4)) AS t(p)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY position ORDER BY counts DESC, name) AS rk FROM counted
)
SELECT position, name, counts FROM ranked WHERE rk <= 50 AND name <> ''
