-- Out-degree distribution of edge_list; null sources form one group of degree 0.
SELECT degree, count(*) AS num_vertices
FROM (SELECT src, count(src) AS degree FROM edge_list GROUP BY src)
GROUP BY degree
