-- Out-degrees of edge_list as stored in the degree table.
SELECT src, count(src) AS degree FROM edge_list GROUP BY src
