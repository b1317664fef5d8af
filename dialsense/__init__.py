"""dialsense: decide from address-book names whether a phone number belongs to a company.

The package is a set of plain ``DataFrame -> DataFrame`` functions built on Spark SQL,
the DataFrame API and Structured Streaming. Every operation works on all phone numbers
at once; a single lookup is the same plan behind a filter, and the request stream runs
the same plan per micro-batch.

Layout:

* ``sources``    reading tables with explicit schemas, the shard store, request decoding
* ``functions``  column expressions: name normalisation, tag voting, tag-scheme logic
* ``operators``  relational building blocks (contacts, tagging, history, sinks, corpus, ...)
* ``plans``      composed jobs: verdicts, request batches, corpus preparation and scoring
* ``streaming``  Structured Streaming front ends over the same plans
* ``jobs``       one ``(spark, tables_dir)`` entry point per job, reading Parquet tables
"""

__version__ = "0.1.0"
