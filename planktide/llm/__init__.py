"""Operators for preparing language-model training text, on documents of any size and number.

Each module holds one operator with its general interface and, below it, a job
``(spark, root) -> DataFrame`` that applies it to the ``documents`` (or ``embeddings``)
table in the folder ``root``.
"""
