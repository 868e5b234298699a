-- Targets without a line of their own.
WITH tokens AS (
  SELECT list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda t: CAST(trim(t, ' ' || chr(9) || chr(13)) AS BIGINT)) AS toks
  FROM adjacency_lines),
adjacency AS (SELECT toks[1] AS id, toks[2:] AS neighbors FROM tokens),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
declared AS (SELECT DISTINCT id FROM adjacency)
SELECT dst AS id, count(*) AS mentions, count(DISTINCT src) AS sources
FROM edges WHERE dst NOT IN (SELECT id FROM declared)
GROUP BY dst
