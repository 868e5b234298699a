-- Product of the left and right operands of matrix_lines.
WITH split_lines AS (SELECT operand, string_split(line, ',') AS parts FROM matrix_lines),
cells AS (
  SELECT operand,
    CAST(trim(parts[1], ' ' || chr(9)) AS BIGINT) AS i,
    CAST(trim(parts[2], ' ' || chr(9)) AS BIGINT) AS j,
    CAST(trim(parts[3], ' ' || chr(9)) AS DOUBLE) AS value
  FROM split_lines),
left_op AS (SELECT i, j, value FROM cells WHERE operand = 'left'),
right_op AS (SELECT i, j, value FROM cells WHERE operand = 'right')
SELECT a.i, b.j, sum(a.value * b.value) + 0.0 AS value
FROM left_op a JOIN right_op b ON a.j = b.i
GROUP BY a.i, b.j
