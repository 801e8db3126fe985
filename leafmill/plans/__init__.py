"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Each query module has a ``*_sql`` counterpart with equivalent DuckDB SQL, where the query can be
expressed in SQL. The tests compare the two. Queries that write tables use ``Warehouse.default``.
"""
