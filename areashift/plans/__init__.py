"""Named queries, grouped by topic.

Every query is a function of ``(spark, data_dir, warehouse_dir=None)`` that returns a DataFrame.
``data_dir`` contains the raw tables. Existing tables in ``warehouse_dir`` are reused, and any tables a query
persists are written there. If it is omitted, everything is recomputed in a new temporary directory.

A ``.sql`` file next to a query is its reference implementation in plain SQL, and the tests compare the two results.
"""
