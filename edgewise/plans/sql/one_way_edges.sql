-- Distinct listed edges whose reverse is not listed.
WITH tokens AS (
  SELECT list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                        lambda t: CAST(trim(t, ' ' || chr(9) || chr(13)) AS BIGINT)) AS toks
  FROM adjacency_lines),
adjacency AS (SELECT toks[1] AS id, toks[2:] AS neighbors FROM tokens),
edges AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency),
declared AS (SELECT DISTINCT id FROM adjacency),
pairs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT p.src, p.dst, p.dst IN (SELECT id FROM declared) AS has_line
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM pairs r WHERE r.src = p.dst AND r.dst = p.src)
