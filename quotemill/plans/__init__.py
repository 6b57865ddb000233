"""Predefined queries over a market dataset, each with the signature ``name(spark, data_dir) -> DataFrame``.

Queries that write output also take ``output_dir``, which defaults to a new directory in the shared
scratch space. Where a result can be expressed in SQL, a ``NAME_SQL`` constant next to the query holds
a DuckDB reference implementation. It favors simplicity over scalability, and tests compare the query to it.
"""
