"""SQL statements (DuckDB dialect) stating what the word and index jobs return.

Each constant states, over the views ``goods``, ``readings`` and
``lexicon_index``, what one job returns; the tests run it in DuckDB and compare
with the Spark job. The statements share their building blocks, which are
defined once here.
"""

from zilex.plans import sql_text

_ITEMS = """items AS (
    SELECT goods_id, goods_category, item_name, regexp_replace(item_name, '[^一-龥]', '', 'g') AS clean_name
    FROM goods
    WHERE dict_type = '100203' AND item_name IS NOT NULL
)"""

_TOP_GLOBAL = """gtok AS (
    SELECT unnest(CASE WHEN clean_name = '' THEN [''] ELSE string_split(clean_name, '') END) AS name FROM items
),
gcnt AS (SELECT name, count(*)::BIGINT AS counts FROM gtok GROUP BY name),
gtop AS (
    SELECT name, counts
    FROM (SELECT *, row_number() OVER (ORDER BY counts DESC, name) AS rk FROM gcnt)
    WHERE rk <= 50 AND name <> ''
)"""

_TOP_CATEGORY = """ctok AS (
    SELECT goods_category,
           unnest(CASE WHEN clean_name = '' THEN [''] ELSE string_split(clean_name, '') END) AS name
    FROM items WHERE goods_category BETWEEN 1 AND 45
),
ccnt AS (SELECT goods_category, name, count(*)::BIGINT AS counts FROM ctok GROUP BY ALL),
ctop AS (
    SELECT goods_category, name, counts
    FROM (SELECT *, row_number() OVER (PARTITION BY goods_category ORDER BY counts DESC, name) AS rk FROM ccnt)
    WHERE rk <= 50 AND name <> ''
),
pcnt AS (
    SELECT goods_category, p AS position, substr(clean_name, p, 1) AS name, count(*)::BIGINT AS counts
    FROM items, (VALUES (2), (3), (4)) AS t(p)
    WHERE goods_category BETWEEN 1 AND 45
    GROUP BY ALL
),
ptop AS (
    SELECT goods_category, position, name, counts
    FROM (SELECT *, row_number() OVER (PARTITION BY goods_category, position ORDER BY counts DESC, name) AS rk
          FROM pcnt)
    WHERE rk <= 50 AND name <> ''
)"""

_GLOBAL_WORDS = """gw2 AS (
    SELECT a.name || b.name AS name, a.counts + b.counts AS counts FROM gtop a JOIN gtop b ON a.name <> b.name
),
gw3 AS (
    SELECT w.name || c.name AS name, w.counts + c.counts AS counts
    FROM gw2 w JOIN gtop c ON position(c.name IN w.name) = 0
),
gw4 AS (
    SELECT w.name || c.name AS name, w.counts + c.counts AS counts
    FROM gw3 w JOIN gtop c ON position(c.name IN w.name) = 0
),
gwords AS (
    SELECT 0::BIGINT AS goods_category, name, counts, length(name)::BIGINT AS name_len
    FROM (SELECT * FROM gw2 UNION ALL SELECT * FROM gw3 UNION ALL SELECT * FROM gw4)
)"""

_CATEGORY_WORDS = """cw2 AS (
    SELECT f.goods_category, f.name || x.name AS name, f.counts + x.counts AS counts
    FROM ctop f JOIN ptop x
      ON x.goods_category = f.goods_category AND x.position = 2 AND x.counts >= 10 AND x.name <> f.name
),
cw3 AS (
    SELECT w.goods_category, w.name || x.name AS name, w.counts + x.counts AS counts
    FROM cw2 w JOIN ptop x
      ON x.goods_category = w.goods_category AND x.position = 3 AND x.counts >= 10
     AND position(x.name IN w.name) = 0
),
cw4 AS (
    SELECT w.goods_category, w.name || x.name AS name, w.counts + x.counts AS counts
    FROM cw3 w JOIN ptop x
      ON x.goods_category = w.goods_category AND x.position = 4 AND x.counts >= 10
     AND position(x.name IN w.name) = 0
),
cwords AS (
    SELECT goods_category, name, counts, length(name)::BIGINT AS name_len
    FROM (SELECT * FROM cw2 UNION ALL SELECT * FROM cw3 UNION ALL SELECT * FROM cw4)
)"""

_ALL_WORDS = """allw AS (SELECT * FROM gwords UNION ALL SELECT * FROM cwords)"""

_KEPT = """kept AS (
    SELECT goods_category, name, counts, name_len
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY goods_category DESC) AS r FROM allw)
    WHERE r = 1
)"""


def _pinyin(source: str) -> str:
    return f"""wchars AS (
    SELECT k.name, t.i, substr(k.name, t.i, 1) AS ch FROM {source} k, range(1, 5) AS t(i) WHERE t.i <= length(k.name)
),
wpy AS (
    SELECT c.name, string_agg(coalesce(lower(r.readings[1]), c.ch), '' ORDER BY c.i) AS pin
    FROM wchars c LEFT JOIN readings r ON r.ch = c.ch
    GROUP BY c.name
)"""


# Every 2- to 4-permutation of the global top characters, scored by the sum.
GLOBAL_WORDS_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_GLOBAL_WORDS}
SELECT name, counts, name_len FROM gwords"""

# Each category's words from its top characters and positional top characters.
CATEGORY_WORDS_SQL = f"""WITH {_ITEMS}, {_TOP_CATEGORY}, {_CATEGORY_WORDS}
SELECT goods_category, name, counts, name_len FROM cwords"""

# Global (scope 0) and category words together, one row per scope and word.
LEXICON_ALL_SCOPES_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}
SELECT goods_category, name, counts, name_len FROM allw"""

# Words made by two or more scopes, and the scope whose document the index keeps.
INDEX_COLLISIONS_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}
SELECT name,
       list_sort(list(goods_category)) AS scopes,
       max(goods_category)::BIGINT AS kept_category,
       arg_max(counts, goods_category)::BIGINT AS kept_counts,
       max(counts)::BIGINT AS max_counts
FROM allw
GROUP BY name
HAVING count(*) >= 2"""

# The documents the index holds after the full build: one per word, from its
# highest scope, with the lower-case pinyin of its characters.
LEXICON_DOCUMENTS_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}, {_KEPT},
{_pinyin("kept")}
SELECT k.name, k.counts, k.goods_category AS goodsCategory, k.name_len AS nameLen, wpy.pin AS pinYin
FROM kept k JOIN wpy USING (name)"""

# Global words as documents of category 0.
GLOBAL_DOCUMENTS_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_GLOBAL_WORDS}, {_pinyin("gwords")}
SELECT g.name, g.counts, 0::BIGINT AS goodsCategory, g.name_len AS nameLen, wpy.pin AS pinYin
FROM gwords g JOIN wpy USING (name)"""

# Category words as documents, the highest category winning each word.
CATEGORY_DOCUMENTS_SQL = f"""WITH {_ITEMS}, {_TOP_CATEGORY}, {_CATEGORY_WORDS},
ckept AS (
    SELECT goods_category, name, counts, name_len
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY goods_category DESC) AS r FROM cwords)
    WHERE r = 1
),
{_pinyin("ckept")}
SELECT k.name, k.counts, k.goods_category AS goodsCategory, k.name_len AS nameLen, wpy.pin AS pinYin
FROM ckept k JOIN wpy USING (name)"""

# Category words per category 1-45 and length 2-4, zero for empty slices.
SLICE_ROW_COUNTS_SQL = f"""WITH {_ITEMS}, {_TOP_CATEGORY}, {_CATEGORY_WORDS},
grid AS (SELECT c::BIGINT AS goods_category, n::BIGINT AS name_len FROM range(1, 46) a(c), range(2, 5) b(n))
SELECT g.goods_category, g.name_len, count(w.name)::BIGINT AS words
FROM grid g LEFT JOIN cwords w ON w.goods_category = g.goods_category AND w.name_len = g.name_len
GROUP BY g.goods_category, g.name_len"""

# The 20 best words per category and length.
TOP_WORDS_BY_CATEGORY_SQL = f"""WITH {_ITEMS}, {_TOP_CATEGORY}, {_CATEGORY_WORDS}
SELECT goods_category, name_len, rank, name, counts
FROM (SELECT *, row_number() OVER (PARTITION BY goods_category, name_len ORDER BY counts DESC, name)::BIGINT AS rank
      FROM cwords)
WHERE rank <= 20"""

# The words of category 7 and length 2.
WORD_SLICE_LOOKUP_SQL = f"""WITH {_ITEMS}, {_TOP_CATEGORY}, {_CATEGORY_WORDS}
SELECT name, counts FROM cwords WHERE goods_category = 7 AND name_len = 2"""

# Ordered pairs of different global top characters, ranked by score then name.
PAIR_PERMUTATIONS_SORTED_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_GLOBAL_WORDS}
SELECT name, counts, row_number() OVER (ORDER BY counts DESC, name)::BIGINT AS rank FROM gw2"""

# Ordered 4-tuples of different global top characters, sharded by the rank
# indexes of the first two characters and ranked within each shard.
QUAD_PERMUTATION_SHARDS_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_GLOBAL_WORDS},
idx AS (SELECT name, (row_number() OVER (ORDER BY counts DESC, name) - 1)::BIGINT AS i FROM gtop),
q AS (
    SELECT a.i AS shard_i, b.i AS shard_j, w.name, w.counts
    FROM gw4 w JOIN idx a ON a.name = substr(w.name, 1, 1) JOIN idx b ON b.name = substr(w.name, 2, 1)
)
SELECT shard_i, shard_j, name, counts,
       row_number() OVER (PARTITION BY shard_i, shard_j ORDER BY counts DESC, name)::BIGINT AS shard_rank
FROM q"""

# Documents per category and length after the full build.
INDEX_STATE_SUMMARY_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}, {_KEPT}
SELECT goods_category AS goodsCategory, name_len AS nameLen, count(*)::BIGINT AS docs
FROM kept GROUP BY ALL"""

# Stored documents the new build no longer produces.
INDEX_STALE_DOCS_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}
SELECT doc_id, goods_category, name_len, counts, indexed_at
FROM lexicon_index
WHERE doc_id NOT IN (SELECT name FROM allw)"""

# Words of the new build that share their pinyin with another word.
PINYIN_HOMOPHONES_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}, {_KEPT},
{_pinyin("kept")}
SELECT pin AS pin_yin, list_sort(list(name)) AS words, count(*)::BIGINT AS n
FROM wpy GROUP BY pin HAVING count(*) >= 2"""

# Stored documents with the new build applied: same id replaced, others kept.
INDEX_UPSERT_MERGE_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}, {_KEPT},
{_pinyin("kept")},
docs AS (SELECT k.name, k.counts, k.goods_category, k.name_len, wpy.pin FROM kept k JOIN wpy USING (name))
SELECT name AS doc_id, name, counts, goods_category, name_len, pin AS pin_yin, 'new' AS source FROM docs
UNION ALL
SELECT doc_id, name, counts, goods_category, name_len, pin_yin, 'kept' AS source
FROM lexicon_index WHERE doc_id NOT IN (SELECT name FROM docs)"""

# Every id of either side, marked added, removed, changed or same.
INDEX_CHANGE_REPORT_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}, {_KEPT},
{_pinyin("kept")},
docs AS (SELECT k.name, k.counts, k.goods_category, k.name_len, wpy.pin FROM kept k JOIN wpy USING (name))
SELECT coalesce(n.name, o.doc_id) AS doc_id,
       CASE WHEN o.doc_id IS NULL THEN 'added'
            WHEN n.name IS NULL THEN 'removed'
            WHEN n.counts IS NOT DISTINCT FROM o.counts
             AND n.goods_category IS NOT DISTINCT FROM o.goods_category
             AND n.name_len IS NOT DISTINCT FROM o.name_len
             AND n.pin IS NOT DISTINCT FROM o.pin_yin THEN 'same'
            ELSE 'changed' END AS status,
       o.counts AS old_counts,
       n.counts AS new_counts
FROM docs n FULL OUTER JOIN lexicon_index o ON o.doc_id = n.name"""

# Per category word: items of its category whose cleaned name contains it.
OBSERVED_WORD_HITS_SQL = f"""WITH {_ITEMS}, {_TOP_CATEGORY}, {_CATEGORY_WORDS},
grams AS (
    SELECT DISTINCT i.rowid_ AS item, i.goods_category, substr(i.clean_name, s.start, n.len) AS name
    FROM (SELECT row_number() OVER () AS rowid_, * FROM items) i,
         (VALUES (2), (3), (4)) AS n(len),
         range(1, 800) AS s(start)
    WHERE s.start + n.len - 1 <= length(i.clean_name)
),
hits AS (SELECT goods_category, name, count(*)::BIGINT AS hits FROM grams GROUP BY ALL)
SELECT w.goods_category, w.name, w.counts, coalesce(h.hits, 0)::BIGINT AS hits
FROM cwords w LEFT JOIN hits h ON h.goods_category = w.goods_category AND h.name = w.name"""

# The four top-character tables in one: category 0 and position 0 mean "any".
FREQUENCY_TABLES_ALL_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY},
gpcnt AS (
    SELECT p AS position, substr(clean_name, p, 1) AS name, count(*)::BIGINT AS counts
    FROM items, (VALUES (2), (3), (4)) AS t(p) GROUP BY ALL
),
gptop AS (
    SELECT position, name, counts
    FROM (SELECT *, row_number() OVER (PARTITION BY position ORDER BY counts DESC, name) AS rk FROM gpcnt)
    WHERE rk <= 50 AND name <> ''
)
SELECT 0::BIGINT AS goods_category, 0::BIGINT AS position, name, counts FROM gtop
UNION ALL SELECT goods_category, 0::BIGINT, name, counts FROM ctop
UNION ALL SELECT 0::BIGINT, position::BIGINT, name, counts FROM gptop
UNION ALL SELECT goods_category, position::BIGINT, name, counts FROM ptop"""

# The build's documents as bulk request pairs: an index action keyed by the word,
# then the document.
INDEX_BULK_EXPORT_SQL = f"""WITH {_ITEMS}, {_TOP_GLOBAL}, {_TOP_CATEGORY}, {_GLOBAL_WORDS}, {_CATEGORY_WORDS}, {_ALL_WORDS}, {_KEPT},
{_pinyin("kept")}
SELECT k.name AS doc_id,
       to_json({{'index': {{'_index': 'goods-category', '_id': k.name}}}})::VARCHAR AS action,
       to_json({{'name': k.name, 'counts': k.counts, 'goodsCategory': k.goods_category,
                 'nameLen': k.name_len, 'pinYin': wpy.pin}})::VARCHAR AS document
FROM kept k JOIN wpy USING (name)"""

# Inside new_docs and new_lists, "goods" is the table with all changes.
LEXICON_REFRESH_SQL = f"""WITH applied AS MATERIALIZED ({sql_text("catalog_apply_changes")}),
old_docs AS MATERIALIZED (SELECT * FROM ({LEXICON_DOCUMENTS_SQL})),
new_docs AS MATERIALIZED (WITH goods AS (SELECT * FROM applied) SELECT * FROM ({LEXICON_DOCUMENTS_SQL})),
old_lists AS MATERIALIZED (SELECT * FROM ({FREQUENCY_TABLES_ALL_SQL})),
new_lists AS MATERIALIZED (WITH goods AS (SELECT * FROM applied) SELECT * FROM ({FREQUENCY_TABLES_ALL_SQL})),
changed AS MATERIALIZED (
    SELECT DISTINCT goods_category
    FROM ((FROM old_lists EXCEPT FROM new_lists) UNION ALL (FROM new_lists EXCEPT FROM old_lists))
    WHERE goods_category > 0 OR position = 0
)
SELECT n.* FROM new_docs n LEFT JOIN old_docs o ON o.name = n.name
WHERE n.goodsCategory IN (FROM changed) OR o.goodsCategory IN (FROM changed)
"""
