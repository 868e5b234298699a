-- Distinct neighbors and triangles of each vertex, edges taken as undirected.
WITH kept AS (SELECT src, dst FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL),
ids AS (SELECT src AS id FROM kept UNION SELECT dst FROM kept),
pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM kept WHERE src <> dst),
neighbors AS (
  SELECT id, count(*) AS n FROM (SELECT a AS id FROM pairs UNION ALL SELECT b FROM pairs) GROUP BY id),
triangles AS (
  SELECT x.a AS a, x.b AS b, y.b AS c
  FROM pairs x JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = x.a AND z.b = y.b),
corners AS (
  SELECT id, count(*) AS n
  FROM (SELECT a AS id FROM triangles UNION ALL SELECT b FROM triangles UNION ALL SELECT c FROM triangles)
  GROUP BY id)
SELECT ids.id, coalesce(neighbors.n, 0) AS neighbors, coalesce(corners.n, 0) AS triangles
FROM ids LEFT JOIN neighbors USING (id) LEFT JOIN corners USING (id)
