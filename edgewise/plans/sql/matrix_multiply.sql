-- cells_left . cells_right, duplicate cells adding.
SELECT a.i, b.j, sum(a.value * b.value) + 0.0 AS value
FROM cells_left a JOIN cells_right b ON a.j = b.i
GROUP BY a.i, b.j
