-- Non-empty dictionary tokens occurring two or more times, with the files holding them.
WITH lines AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
    FROM dict_lines
),
toks AS (
    SELECT file_name, unnest(CASE WHEN regexp_matches(v, '^ +$') THEN []::VARCHAR[]
                                  ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END) AS name
    FROM lines
)
SELECT name, count(*)::BIGINT AS counts, count(DISTINCT file_name)::BIGINT AS files
FROM toks WHERE name <> '' GROUP BY name HAVING count(*) >= 2
