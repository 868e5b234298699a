-- The out-degree distribution rendered in the tab, comma and parenthesized styles.
WITH h AS (
  SELECT degree, count(*) AS num_vertices
  FROM (SELECT src, count(src) AS degree FROM edge_list GROUP BY src)
  GROUP BY degree)
SELECT 'tab' AS style, degree, degree::VARCHAR || chr(9) || num_vertices::VARCHAR AS line FROM h
UNION ALL
SELECT 'comma', degree, degree::VARCHAR || ',' || num_vertices::VARCHAR FROM h
UNION ALL
SELECT 'paren', degree, '(' || degree::VARCHAR || ',' || num_vertices::VARCHAR || ')' FROM h
