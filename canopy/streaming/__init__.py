"""Structured Streaming versions of the log decoders, counters and running rates.

Every query checkpoints its progress and state in a folder under the session's
``spark.checkpoint.dir`` and appends to a sink table, so a stopped query restarts
from its last committed batch without loss or duplicates. Each ``run_*`` job drains
the available input (``availableNow``) and returns the final table; the ``start_*``
functions start a query with any trigger for continuous use.
"""
