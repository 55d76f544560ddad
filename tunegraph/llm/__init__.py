"""Preparing text and vectors for language-model training, as Spark jobs.

Each module holds one operator: a function over DataFrames or columns. ``queries`` applies them to the tables ``documents``, ``embeddings``,
``pages`` and ``conversations`` of a data folder.
"""
