"""starmart: a PySpark engine for building and querying a dimensional sales warehouse.

The package turns raw marketplace files (orders, order lines, payments, buyers, sellers,
products, category names, leads and closed deals) into staging tables, keyed dimensions and
fact tables, keeps type 2 and type 3 history from batch or streaming change feeds, checks the
warehouse's integrity, and answers business questions over it.

Layout:

* ``sources``    declared schemas, readers and writers (Parquet, CSV, JDBC)
* ``functions``  column expressions (calendar attributes, exact money sums, null-safe matching)
* ``operators``  generic DataFrame operators (surrogate keys, dimensions, lookups, merges,
                 profiling and integrity checks, slowly changing dimensions)
* ``plans``      the marketplace warehouse built from those operators, and its reports
* ``streaming``  Structured Streaming maintenance of the history dimensions
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
