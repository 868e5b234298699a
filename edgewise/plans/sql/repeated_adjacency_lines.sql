-- Ids with two or more lines.
WITH tokens AS (
  SELECT list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda t: CAST(trim(t, ' ' || chr(9) || chr(13)) AS BIGINT)) AS toks
  FROM adjacency_lines),
adjacency AS (SELECT toks[1] AS id, toks[2:] AS neighbors FROM tokens),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
declared AS (SELECT DISTINCT id FROM adjacency)
SELECT id, count(*) AS lines, count(*) - count(DISTINCT neighbors) AS identical_lines,
       sum(len(neighbors))::BIGINT AS neighbors
FROM adjacency GROUP BY id HAVING count(*) >= 2
