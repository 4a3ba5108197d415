"""Training-data operators: language, tokens, duplicates, quality, mixing, archives and search.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the tables of a source folder.  Nothing outside this package imports it.
"""
