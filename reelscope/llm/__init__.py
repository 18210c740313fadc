"""Operators that prepare text collections for training language models.

Each module holds one operator: a DataFrame in, a DataFrame out, with its work spread by Spark.
``queries`` applies them to the ``documents``, ``pages``, ``labels`` and ``embeddings`` tables.
"""
