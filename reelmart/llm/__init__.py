"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and, where the
operator runs over the ``documents`` table or its neighbours, a query function of
``(spark, tables_dir)`` that applies it with production parameters.
"""
