-- Edges whose endpoints both have seed labels, with those labels.
WITH tokens AS (
  SELECT list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda t: CAST(trim(t, ' ' || chr(9) || chr(13)) AS BIGINT)) AS toks
  FROM adjacency_lines),
adjacency AS (SELECT toks[1] AS id, toks[2:] AS neighbors FROM tokens),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
declared AS (SELECT DISTINCT id FROM adjacency)
SELECT e.src, e.dst, e.src AS src_component, e.dst AS dst_component
FROM edges e JOIN declared s ON e.src = s.id JOIN declared t ON e.dst = t.id
