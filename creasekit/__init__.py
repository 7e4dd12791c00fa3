"""creasekit: turn ball-by-ball match documents into a checked star schema on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``   reading landed JSON files with lineage, the raw layer, CSV export
* ``functions`` column expressions shared by several jobs (null tokens, seasons, calendar)
* ``operators`` general building blocks: dense keys, flattening, bounded lookups, checks
* ``plans``     the match jobs: clean layer, dimensions, facts, scorecards, reports
* ``streaming`` Structured Streaming versions of the landing ingest
* ``jobs``      one function per job, ``job(spark, data_dir, ...) -> DataFrame``
"""

__version__ = "0.1.0"
