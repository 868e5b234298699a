-- Cosine similarity of every two columns that share a row.
WITH cells AS (SELECT i, j, sum(value) AS v FROM cells_left GROUP BY i, j),
lengths AS (SELECT j, sqrt(sum(v * v)) AS length FROM cells GROUP BY j),
dots AS (
  SELECT a.j AS col_a, b.j AS col_b, sum(a.v * b.v) AS dot
  FROM cells a JOIN cells b ON a.i = b.i AND a.j < b.j GROUP BY a.j, b.j)
SELECT col_a, col_b,
       CASE WHEN x.length > 0 AND y.length > 0 THEN dot / x.length / y.length END AS similarity
FROM dots JOIN lengths x ON x.j = col_a JOIN lengths y ON y.j = col_b
