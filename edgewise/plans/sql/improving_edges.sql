-- Edges whose source label is below the target label after one round.
WITH tokens AS (
  SELECT list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda t: CAST(trim(t, ' ' || chr(9) || chr(13)) AS BIGINT)) AS toks
  FROM adjacency_lines),
adjacency AS (SELECT toks[1] AS id, toks[2:] AS neighbors FROM tokens),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
declared AS (SELECT DISTINCT id FROM adjacency),
candidates AS (
  SELECT id, id AS component FROM declared
  UNION ALL
  SELECT e.dst, e.src FROM edges e JOIN declared d ON e.src = d.id),
one_round AS (SELECT id, min(component) AS component FROM candidates GROUP BY id)
SELECT e.src, e.dst, a.component AS src_component, b.component AS dst_component
FROM edges e JOIN one_round a ON e.src = a.id JOIN one_round b ON e.dst = b.id
WHERE a.component < b.component
