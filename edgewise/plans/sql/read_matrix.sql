-- matrix_lines parsed to typed cells with their operand.
WITH split_lines AS (SELECT operand, string_split(line, ',') AS parts FROM matrix_lines),
cells AS (
  SELECT operand,
    CAST(trim(parts[1], ' ' || chr(9)) AS BIGINT) AS i,
    CAST(trim(parts[2], ' ' || chr(9)) AS BIGINT) AS j,
    CAST(trim(parts[3], ' ' || chr(9)) AS DOUBLE) AS value
  FROM split_lines)
SELECT operand, i, j, value FROM cells
