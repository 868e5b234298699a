-- Distinct non-null ids of edge_list.
SELECT src AS id FROM edge_list WHERE src IS NOT NULL
UNION
SELECT dst FROM edge_list WHERE dst IS NOT NULL
