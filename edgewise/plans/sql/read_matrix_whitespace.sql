-- cells_left read back from whitespace text holds exactly its rows.
SELECT i, j, value FROM cells_left
