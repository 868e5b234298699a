-- Every product of a cells_left entry (i, k) and a cells_right entry (k, j).
SELECT a.i, a.j AS k, b.j, a.value * b.value AS value
FROM cells_left a JOIN cells_right b ON a.j = b.i
