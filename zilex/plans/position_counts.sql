-- The character at positions 2, 3 and 4 of every cleaned item name ('' when too short).
WITH items AS (
    SELECT regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL
)
SELECT p::BIGINT AS position, substr(clean_name, p, 1) AS name, count(*)::BIGINT AS counts
FROM items, (VALUES (2), (3), (4)) AS t(p)
GROUP BY p, substr(clean_name, p, 1)
