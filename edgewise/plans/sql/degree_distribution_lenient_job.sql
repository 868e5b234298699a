-- Out-degree distribution of leniently parsed edge_feed lines.
WITH split_lines AS (
  SELECT *, string_split(line, ',') AS parts FROM edge_feed),
fields AS (
  SELECT *, len(parts) AS n_fields,
    trim(parts[1], ' ' || chr(9) || chr(13)) AS f1,
    trim(parts[2], ' ' || chr(9) || chr(13)) AS f2
  FROM split_lines),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS src,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS dst
  FROM fields),
checked AS (
  SELECT *, CASE WHEN n_fields < 2 THEN 'missing_field' WHEN src IS NULL THEN 'bad_src'
                 WHEN dst IS NULL THEN 'bad_dst' END AS reason
  FROM parsed)
SELECT degree, count(*) AS num_vertices
FROM (SELECT src, count(src) AS degree FROM checked GROUP BY src)
GROUP BY degree
