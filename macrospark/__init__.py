"""Exchange-rate and macro-indicator warehouse on Spark.

The package turns landed HTTP source responses (daily exchange rates and annual
indicators) into annual series per country, loads them into a star schema on
Parquet, and derives year-over-year reports, KPI labels, trend tables and audits.

Layout:

* ``sources``   -- table readers, request lists, the HTTP fetch, response
                   validation and JSON flattening.
* ``functions`` -- column expressions (year parsing, label formatting).
* ``operators`` -- DataFrame -> DataFrame building blocks: series, history
                   merges, changes, reshaping, audits.
* ``plans``     -- warehouse load and report plans composed from operators.
* ``streaming`` -- Structured Streaming versions of the landing and load jobs.
* ``jobs``      -- one function per named query, taking (spark, folder).
"""

__all__ = ["jobs"]
