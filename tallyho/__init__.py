"""tallyho: commerce and customer analytics as Spark DataFrame jobs.

The package is organised in layers:

* ``sources``   -- declared input schemas, Parquet readers and stored tables.
* ``functions`` -- column expressions shared by the jobs (text cleaning, dates, rounding).
* ``operators`` -- domain-free relational building blocks (top-k, as-of match, shares,
  transitions, exact percentiles, basket combinations).
* ``plans``     -- the analyses, one module per business domain.
* ``streaming`` -- incremental jobs that keep stored tables current as batches arrive.

Every analysis is a pure function from DataFrames to a lazy DataFrame; the job
functions named after each analysis read their inputs from a folder of Parquet
tables and call it.
"""

__all__ = ["session"]
