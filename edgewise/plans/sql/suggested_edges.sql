-- Up to ten new targets for each vertex: those that most of its targets link to.
WITH links AS (
  SELECT DISTINCT src, dst FROM edge_list WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
common AS (
  SELECT a.src AS id, b.dst AS suggested, count(*) AS common
  FROM links a JOIN links b ON b.src = a.dst
  WHERE a.src <> b.dst GROUP BY a.src, b.dst),
fresh AS (
  SELECT * FROM common WHERE NOT EXISTS (SELECT 1 FROM links WHERE src = common.id AND dst = common.suggested)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested) AS rank FROM fresh)
SELECT id, suggested, common, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
