-- Adjacency lists of edge_list (neighbors sorted); vertices that are only targets get [].
WITH kept AS (SELECT src, dst FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL),
ids AS (SELECT src AS id FROM kept UNION SELECT dst FROM kept),
lists AS (SELECT src AS id, list_sort(list(dst)) AS neighbors FROM kept GROUP BY src)
SELECT ids.id, coalesce(lists.neighbors, []::BIGINT[]) AS neighbors
FROM ids LEFT JOIN lists USING (id)
