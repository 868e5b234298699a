-- Number of five-round components of each size.
WITH RECURSIVE tokens AS (
  SELECT list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda t: CAST(trim(t, ' ' || chr(9) || chr(13)) AS BIGINT)) AS toks
  FROM adjacency_lines),
adjacency AS (SELECT toks[1] AS id, toks[2:] AS neighbors FROM tokens),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
declared AS (SELECT DISTINCT id FROM adjacency),
reach(id, origin, hops) AS (
  SELECT id, id, 0 FROM declared
  UNION
  SELECT e.dst, r.origin, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.hops < 5),
labels AS (SELECT id, min(origin) AS component FROM reach GROUP BY id)
SELECT size, count(*) AS num_components
FROM (SELECT component, count(*) AS size FROM labels GROUP BY component)
GROUP BY size
