-- Data quality per stored dict_type value.
WITH g AS (
    SELECT *, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name,
           row_number() OVER (PARTITION BY goods_id ORDER BY goods_id) AS copy_no
    FROM goods
)
SELECT dict_type, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE copy_no > 1)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE item_name IS NULL)::BIGINT AS null_names,
       count(*) FILTER (WHERE item_name IS NOT NULL AND clean_name = '')::BIGINT AS no_han_names,
       count(*) FILTER (WHERE goods_category IS NULL)::BIGINT AS null_category,
       count(*) FILTER (WHERE goods_category NOT BETWEEN 1 AND 45)::BIGINT AS out_of_range_category
FROM g GROUP BY dict_type
