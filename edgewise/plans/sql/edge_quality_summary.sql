-- Data-quality counts of edge_list.
SELECT
  count(*) AS rows,
  count(*) FILTER (WHERE src IS NULL) AS null_src,
  count(*) FILTER (WHERE dst IS NULL) AS null_dst,
  count(*) FILTER (WHERE src = dst) AS self_loops,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edge_list)) AS duplicate_rows,
  count(DISTINCT src) AS sources,
  count(DISTINCT dst) AS targets
FROM edge_list
