-- A staged copy of edge_list holds exactly its rows.
SELECT src, dst FROM edge_list
