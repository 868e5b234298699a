-- cells_left with repeated cells added.
SELECT i, j, sum(value) + 0.0 AS value FROM cells_left GROUP BY i, j
