-- Per dictionary file: lines, tokens, empty tokens, distinct non-empty tokens, and a
-- byte-order mark at the start of its first line.
WITH lines AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
    FROM dict_lines
),
toks AS (
    SELECT file_name, unnest(CASE WHEN regexp_matches(v, '^ +$') THEN []::VARCHAR[]
                                  ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END) AS name
    FROM lines
),
per_line AS (
    SELECT file_name, count(*)::BIGINT AS lines,
           arg_min(starts_with(value, chr(65279)), line_no) AS bom
    FROM dict_lines GROUP BY file_name
),
per_tok AS (
    SELECT file_name, count(*)::BIGINT AS tokens, count(*) FILTER (WHERE name = '')::BIGINT AS empty_tokens,
           count(DISTINCT name) FILTER (WHERE name <> '')::BIGINT AS distinct_tokens
    FROM toks GROUP BY file_name
)
SELECT l.file_name, l.lines, coalesce(t.tokens, 0)::BIGINT AS tokens,
       coalesce(t.empty_tokens, 0)::BIGINT AS empty_tokens,
       coalesce(t.distinct_tokens, 0)::BIGINT AS distinct_tokens, l.bom
FROM per_line l LEFT JOIN per_tok t USING (file_name)
