-- Edges of the checked feed lines: the first two fields, every line kept.
SELECT CAST(trim(string_split(line, ',')[1], ' ' || chr(9) || chr(13)) AS BIGINT) AS src,
       CAST(trim(string_split(line, ',')[2], ' ' || chr(9) || chr(13)) AS BIGINT) AS dst
FROM edge_feed_clean
