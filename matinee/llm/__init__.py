"""Operators that prepare text, conversations and embeddings for training language models.

Each operator takes DataFrames and has its own module; `queries` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""
