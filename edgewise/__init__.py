"""edgewise: batch analytics on large graphs and sparse matrices, built on Spark DataFrames.

The library computes out-degree distributions, connected components by minimum-label
propagation, and sparse matrix products, and reads and writes the text and table formats
those jobs exchange. Every operator is a function from DataFrames to DataFrames; Catalyst
plans the work and the data never passes through the Spark driver.
"""

__version__ = "0.1.0"
