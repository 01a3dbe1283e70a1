"""lakelens: DataFrame jobs for tables and streams on Apache Spark.

Subpackages:

- ``sources``: file, JDBC and catalog readers and writers.
- ``operators``: relational building blocks (nulls, aggregates, joins, set
  operations, ordering, user-function hooks).
- ``functions``: column expressions for text, dates, records and geography.
- ``plans``: ready-made reports over cars, movies, stock quotes, payroll,
  web access logs and taxi rides.
- ``streaming``: Structured Streaming sources, sinks and the streaming jobs.
"""

__version__ = "0.1.0"
