"""streamlens: stream and table analytics on Apache Spark.

Every job is a function from DataFrames to a DataFrame built from Spark's
own column expressions, so the same code runs over a static table or a
streaming DataFrame.  The sub-packages are:

* ``sources``   -- reading tables, file folders, broker and shard records
* ``functions`` -- column expressions: tokenizers, log and message parsers
* ``operators`` -- windows, rankings, joins, running totals, state, sketches
* ``plans``     -- the end-to-end jobs, one function per job
* ``streaming`` -- sinks and runners for Structured Streaming queries
"""

__version__ = "0.1.0"
