-- Out-degrees of edge_list plus those of the distinct valid edge_feed lines.
WITH first_arrivals AS (
  SELECT file_name, line_no, min(arrived_at) AS arrived_at, arg_min(line, arrived_at) AS line
  FROM edge_feed GROUP BY file_name, line_no),
split_lines AS (
  SELECT *, string_split(line, ',') AS parts FROM first_arrivals),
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
  FROM parsed),
stored AS (SELECT src AS id, count(*) AS degree FROM edge_list WHERE src IS NOT NULL GROUP BY src),
batch AS (SELECT src AS id, count(*) AS added FROM checked WHERE reason IS NULL GROUP BY src)
SELECT coalesce(stored.id, batch.id) AS id, (coalesce(degree, 0) + coalesce(added, 0))::BIGINT AS degree
FROM stored FULL OUTER JOIN batch ON stored.id = batch.id
