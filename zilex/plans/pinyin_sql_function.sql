-- Lower-case pinyin of every stored index word.
WITH r AS (SELECT ch, lower(readings[1]) AS rd FROM readings WHERE len(readings) > 0 AND readings[1] IS NOT NULL),
c AS (SELECT doc_id, name, unnest(generate_series(1, length(name))) AS i FROM lexicon_index),
p AS (
    SELECT c.doc_id,
           string_agg(CASE WHEN r.rd IS NOT NULL AND unicode(substr(c.name, c.i, 1)) > 128
                                AND unicode(substr(c.name, c.i, 1)) <= 65535
                           THEN r.rd ELSE substr(c.name, c.i, 1) END, '' ORDER BY c.i) AS raw
    FROM c LEFT JOIN r ON r.ch = substr(c.name, c.i, 1)
    GROUP BY c.doc_id
)
SELECT l.doc_id, regexp_replace(coalesce(p.raw, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pin_yin
FROM lexicon_index l LEFT JOIN p USING (doc_id)
