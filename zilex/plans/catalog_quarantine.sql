-- Goods rows the lexicon cannot use, with the first check each fails.
SELECT goods_id,
       CASE WHEN dict_type IS NULL OR dict_type <> '100203' THEN 'dict_type'
            WHEN item_name IS NULL THEN 'null_name'
            WHEN regexp_replace(item_name, '[^一-龥]', '', 'g') = '' THEN 'no_han'
            ELSE 'category' END AS reason
FROM goods
WHERE dict_type IS NULL OR dict_type <> '100203' OR item_name IS NULL
   OR regexp_replace(item_name, '[^一-龥]', '', 'g') = ''
   OR goods_category IS NULL OR goods_category NOT BETWEEN 1 AND 45
