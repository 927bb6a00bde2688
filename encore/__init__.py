"""encore: collaborative filtering on play-count tables, built as Spark DataFrame jobs.

Subpackages:

- ``sources``   reading and writing play tables, factor tables, vector text and the trial log
- ``functions`` column expressions: hashing, vector arithmetic, vector text, ranking metrics
- ``operators`` DataFrame-in / DataFrame-out building blocks (profiling, sampling, encoding,
                model fitting, scoring, exact and approximate inner-product search, metrics)
- ``plans``     end-to-end jobs that read a folder of tables and return one result DataFrame
- ``streaming`` Structured Streaming ingestion and running totals
"""

__version__ = "0.1.0"
