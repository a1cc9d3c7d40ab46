"""quarry: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Layout:

* ``sources``   - readers, writers and keyed tables (parquet, text, JSON, CSV, catalog tables)
* ``functions`` - column-level parsers and converters (tokenizers, log / page-count / adjacency
                  parsers, colour-space conversions)
* ``operators`` - reusable relational building blocks (top-with-ties, latest-per-key, upsert,
                  previous-day join, correlation, least squares, breadth-first search)
* ``streaming`` - Structured Streaming sources and stateful jobs
* ``plans``     - the end-to-end jobs, one module per domain; every job is a function of
                  ``(spark, data_dir, ...)`` that returns a DataFrame
"""

__version__ = "0.1.0"
