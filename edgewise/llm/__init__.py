"""Operators that prepare text for language-model training: deduplication, filtering,
tokenization, packing, page text and vector search.

Each operator takes DataFrames and returns DataFrames; :mod:`edgewise.llm.queries` applies
them to a folder of Parquet tables. Nothing else in the library imports this package.
"""
