"""paddock: batch analytics for motor-racing result feeds on Apache Spark.

The library loads dated feed deliveries into lineage-stamped processed tables,
keeps them current with race-level replacement, builds the presentation tables
(race results, standings, scores) and runs reports and analyses over them.

Subpackages:

* ``sources``   - declared schemas, feed scans, raw external tables, sinks.
* ``functions`` - column expressions shared by the jobs.
* ``operators`` - reusable DataFrame operators (dedupe, merges, current state).
* ``plans``     - the jobs and reports, each a function returning a DataFrame.
* ``streaming`` - Structured Streaming variants of the loads.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
