-- Rows per source of edge_list; the null-source group has degree 0.
SELECT src AS id, count(src) AS degree FROM edge_list GROUP BY src
