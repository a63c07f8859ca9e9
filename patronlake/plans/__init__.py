"""Named queries that each take ``(spark, data_dir)`` and return a DataFrame.

The data directory contains the tables defined in ``sources.tables``. Queries that write output
accept an optional ``output_dir``, which defaults to a new directory in the shared workspace.

A query module's companion ``<module>_sql`` provides independent reference implementations in
DuckDB SQL over the same tables. The tests compare their results.
"""
