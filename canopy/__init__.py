"""canopy: question-driven analytics and reply-log analytics on Spark.

The package is organised by role:

* ``canopy.sources``   - declared schemas, table readers, result sinks.
* ``canopy.functions`` - column expressions (previews, decimals, names, SQL text).
* ``canopy.operators`` - ``DataFrame -> DataFrame`` operators.
* ``canopy.plans``     - named jobs that read a folder of tables and return a result.
* ``canopy.streaming`` - Structured Streaming versions of the log decoders and counters.
"""

__version__ = "0.1.0"
