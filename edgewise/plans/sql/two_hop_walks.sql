-- Two-step walks src -> b -> dst with edge multiplicities.
SELECT a.src, b.dst, count(*)::BIGINT AS walks
FROM edge_list a JOIN edge_list b ON a.dst = b.src
WHERE a.src IS NOT NULL AND b.dst IS NOT NULL
GROUP BY a.src, b.dst
