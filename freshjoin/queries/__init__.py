"""Built-in jobs for a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``<name>.parquet`` for sources ``table1`` to ``table4``, joined on ``id``:

* ``tableN_load``: the full load. ``table4`` has multiple rows per id and primary key ``row_id``.
* ``tableN_batches``: raw deliveries of complete rows, with label columns as strings.
* ``tableN_feed``: the change feed exported by the upstream system since the full load.
* ``table2_reload``: a later full extract.

Jobs that write tables use a new scratch directory and namespace. Each ``_SQL`` constant is the
DuckDB reference query for the adjacent job, and the tests compare their results.
"""
