-- Out-degree distribution of the checked feed lines.
WITH edges AS (
  SELECT CAST(trim(string_split(line, ',')[1], ' ' || chr(9) || chr(13)) AS BIGINT) AS src
  FROM edge_feed_clean)
SELECT degree, count(*) AS num_vertices
FROM (SELECT src, count(*) AS degree FROM edges GROUP BY src)
GROUP BY degree
