"""tidemark: load, clean and total large tables with Spark.

Sub-packages:

* ``sources``   -- file, database and synthetic-data readers
* ``sinks``     -- file and database writers
* ``functions`` -- column expressions (CSV fields, time text, seeded draws)
* ``operators`` -- DataFrame transforms: filters, dedup, sums, profiles, joins
* ``plans``     -- whole jobs: initial and delta loads, and the named queries
* ``streaming`` -- Structured Streaming jobs over line streams
"""

__version__ = "0.1.0"
