"""jobsift: job-posting ingestion and resume matching as Spark DataFrame jobs.

The library turns saved job-search pages into posting rows, cleans and
deduplicates staged batches, appends new postings to a store (Parquet or
JDBC, in batch or with Structured Streaming), extracts keywords from
descriptions and scores resumes against postings.

Every operator is a plain function ``DataFrame -> DataFrame`` (or
``Column -> Column`` for scalar helpers) so they chain with
``DataFrame.transform``.  Paths, limits, prefixes and the clock are
parameters.
"""

__version__ = "0.1.0"
