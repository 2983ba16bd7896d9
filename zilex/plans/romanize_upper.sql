-- Upper-case pinyin of every distinct dictionary token.
WITH lines AS (
    SELECT CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
    FROM dict_lines
),
toks AS (
    SELECT DISTINCT unnest(CASE WHEN regexp_matches(v, '^ +$') THEN []::VARCHAR[]
                                ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END) AS name
    FROM lines
),
r AS (SELECT ch, upper(readings[1]) AS rd FROM readings WHERE len(readings) > 0 AND readings[1] IS NOT NULL),
c AS (SELECT name, length(name) AS n, unnest(generate_series(1, length(name))) AS i FROM toks),
p AS (
    SELECT c.name,
           string_agg(CASE WHEN r.rd IS NOT NULL AND unicode(substr(c.name, c.i, 1)) > 128
                                AND unicode(substr(c.name, c.i, 1)) <= 65535
                           THEN r.rd ELSE substr(c.name, c.i, 1) END, '' ORDER BY c.i) AS raw
    FROM c LEFT JOIN r ON r.ch = substr(c.name, c.i, 1)
    GROUP BY c.name
)
SELECT t.name, regexp_replace(coalesce(p.raw, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pin_yin
FROM toks t LEFT JOIN p USING (name)
