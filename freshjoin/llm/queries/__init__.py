"""Predefined jobs that take ``(spark, data_dir)`` and apply an operator with production settings.

The data directory contains Parquet tables: ``documents`` (doc_id, text, source), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Jobs that can
be expressed in plain SQL have a DuckDB reference query, which the tests compare against.
"""
