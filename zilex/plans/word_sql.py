"""Reference SQL (DuckDB) for the jobs over words in use."""

WORD_DISCOVERY_SQL = """
WITH names AS (
    SELECT regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
), spots AS (
    SELECT clean, unnest(range(1, length(clean) + 1)) AS i FROM names
), strings AS (
    SELECT substr(clean, i, n) AS name, n, CASE WHEN i > 1 THEN substr(clean, i - 1, 1) ELSE '' END AS before,
           substr(clean, i + n, 1) AS after
    FROM spots, range(1, 5) AS sizes(n) WHERE i + n - 1 <= length(clean)
), shares AS (
    SELECT name, n, counts, counts / sum(counts) OVER (PARTITION BY n) AS share
    FROM (SELECT name, n, count(*) AS counts FROM strings GROUP BY ALL)
), cuts AS (
    SELECT w.name, min(w.share / (u.share * v.share)) AS cohesion
    FROM shares w, range(1, 4) AS c(cut), shares u, shares v
    WHERE w.counts >= 10 AND w.n > cut AND u.name = left(w.name, cut) AND v.name = substr(w.name, cut + 1)
    GROUP BY w.name
), varieties AS (
    SELECT name, 'before' AS side, exp(ln(sum(c)) - sum(c * ln(c)) / sum(c)) AS variety
    FROM (SELECT name, before, count(*) AS c FROM strings GROUP BY ALL) GROUP BY name
    UNION ALL
    SELECT name, 'after', exp(ln(sum(c)) - sum(c * ln(c)) / sum(c))
    FROM (SELECT name, after, count(*) AS c FROM strings GROUP BY ALL) GROUP BY name
)
SELECT w.name, w.n AS name_len, w.counts, cohesion, greatest(b.variety, 1) AS left_variety, greatest(a.variety, 1) AS right_variety
FROM shares w JOIN cuts USING (name)
JOIN varieties b ON b.name = w.name AND b.side = 'before'
JOIN varieties a ON a.name = w.name AND a.side = 'after'
"""

SEGMENT_ITEM_NAMES_SQL = f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT name, name_len FROM ({WORD_DISCOVERY_SQL}) WHERE cohesion >= 100
), items AS (
    SELECT DISTINCT goods_id, goods_category, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean
    FROM goods WHERE dict_type = '100203' AND item_name IS NOT NULL
), pieces AS (
    SELECT goods_id, goods_category, 0::BIGINT AS position, '' AS name, clean AS rest FROM items
    UNION ALL
    SELECT goods_id, goods_category, position + 1, left(rest, size), substr(rest, size + 1)
    FROM (
        SELECT p.*, CASE WHEN w4.name IS NOT NULL THEN 4 WHEN w3.name IS NOT NULL THEN 3
                         WHEN w2.name IS NOT NULL THEN 2 ELSE 1 END AS size
        FROM pieces p
        LEFT JOIN words w4 ON w4.name_len = 4 AND w4.name = left(rest, 4)
        LEFT JOIN words w3 ON w3.name_len = 3 AND w3.name = left(rest, 3)
        LEFT JOIN words w2 ON w2.name_len = 2 AND w2.name = left(rest, 2)
        WHERE rest <> ''
    )
)
SELECT goods_id, goods_category, position, name FROM pieces WHERE position > 0
"""

# pin_yin of a document is what the SQL function pinYin gives for its name.
SUGGESTION_TABLE_SQL = """
WITH first_readings AS (
    SELECT ch, lower(readings[1]) AS reading FROM readings WHERE len(readings) > 0 AND readings[1] IS NOT NULL
), chars AS (
    SELECT doc_id, name, unnest(range(1, length(name) + 1)) AS i FROM lexicon_index
), pinyin AS (
    SELECT doc_id, trim(string_agg(
        CASE WHEN unicode(substr(name, i, 1)) BETWEEN 129 AND 65535 THEN coalesce(reading, substr(name, i, 1))
             ELSE substr(name, i, 1) END, '' ORDER BY i)) AS spelled
    FROM chars LEFT JOIN first_readings ON ch = substr(name, i, 1) GROUP BY doc_id
), texts AS (
    SELECT doc_id, counts, name AS text FROM lexicon_index
    UNION ALL SELECT doc_id, counts, spelled FROM lexicon_index JOIN pinyin USING (doc_id)
), prefixes AS (
    SELECT DISTINCT left(text, n) AS prefix, doc_id, counts
    FROM (SELECT *, unnest(range(1, length(text) + 1)) AS n FROM texts)
)
SELECT prefix, rank, doc_id, counts
FROM (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY counts DESC, doc_id) AS rank FROM prefixes)
WHERE rank <= 10
"""
