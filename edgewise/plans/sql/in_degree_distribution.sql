-- In-degree distribution of edge_list; null targets form one group of degree 0.
SELECT degree, count(*) AS num_vertices
FROM (SELECT dst, count(dst) AS degree FROM edge_list GROUP BY dst)
GROUP BY degree
