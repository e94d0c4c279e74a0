"""tidewater: keyed stream analytics for sensor readings on PySpark.

The library is a set of ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform`` and run unchanged on a laptop or a large cluster:

* ``tidewater.functions``  column expressions (strict parsing, Java-style
  remainders, rendering, time buckets, UTF-8 handling);
* ``tidewater.operators``  relational operators (routing, running aggregates
  over an explicit arrival order, event-time and arrival-time windows,
  watermarks and lateness, timers, enrichment joins, top-N, sketches);
* ``tidewater.sources`` / ``tidewater.sinks``  readers and writers for tables,
  text files, watched folders, message topics and JDBC databases;
* ``tidewater.streaming``  restartable Structured Streaming jobs;
* ``tidewater.plans``  the named jobs, each a function ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
