"""eddy: clickstream metrics and database change feeds on Apache Spark.

The package is organised by role:

* ``eddy.functions``  - column expressions (time parsing, text, rendering, CDC images).
* ``eddy.operators``  - DataFrame -> DataFrame operators (windows, running aggregates,
  joins, change-data handling, timers, user-function hosts).
* ``eddy.sources`` / ``eddy.sinks`` - readers and writers (files, bus frames, JDBC, tables).
* ``eddy.streaming``  - Structured Streaming jobs built from the same operators.
* ``eddy.plans``      - named jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
