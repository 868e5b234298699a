-- Vertices per undirected connected component.
WITH RECURSIVE tokens AS (
  SELECT list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda t: CAST(trim(t, ' ' || chr(9) || chr(13)) AS BIGINT)) AS toks
  FROM adjacency_lines),
adjacency AS (SELECT toks[1] AS id, toks[2:] AS neighbors FROM tokens),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
declared AS (SELECT DISTINCT id FROM adjacency),
both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
all_ids AS (SELECT id FROM declared UNION SELECT dst FROM edges),
reach(id, origin) AS (
  SELECT id, id FROM all_ids
  UNION
  SELECT e.dst, r.origin FROM reach r JOIN both_ways e ON e.src = r.id),
labels AS (SELECT id, min(origin) AS component FROM reach GROUP BY id)
SELECT component, count(*) AS size FROM labels GROUP BY component
