"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to the corpus
tables (``documents``, ``benchmark``, ``labels``, ``embeddings``,
``conversations``). Nothing else in the package depends on this one.
"""
