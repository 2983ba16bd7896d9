-- Character occurrences of catalogue item names per UTC day of change.
WITH items AS (
    SELECT CASE WHEN updated_at IS NULL OR updated_at < created_at THEN created_at ELSE updated_at END AS change_time,
           regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL
)
SELECT CAST(change_time AS DATE) AS day, name, count(*)::BIGINT AS counts
FROM (SELECT change_time, unnest(string_split(clean_name, '')) AS name FROM items WHERE clean_name <> '')
GROUP BY ALL
