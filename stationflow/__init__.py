"""Station analytics over bike-share trips, built on Spark.

The package turns trip CSV files into start and end events, validates the
keyed JSON event log, pairs the two halves of each ride in whichever order
they arrive, and keeps per-station views that answer what last happened at a
station, its net bike balance, the busiest station and average trip times.

Layout:

* ``functions`` -- column expressions (time parsing, rounding, text cleanup).
* ``sources``   -- readers for the event log, trip CSV lines and the view store.
* ``operators`` -- reusable DataFrame operators (ride pairing, chunked running
  scans, positions, graph iterations).
* ``plans``     -- the named queries, each a function of (spark, tables_dir).
* ``streaming`` -- Structured Streaming jobs that keep the views up to date.
"""

__version__ = "0.1.0"
