"""Retail order analytics on Apache Spark.

The package turns raw customer, product, order and payment exports into validated
bronze, silver and gold tables, and answers business reports over them.  Everything is
expressed with DataFrame operations and built-in Spark SQL functions, so Catalyst plans
and Tungsten executes every step, on one machine or on a cluster.

Layout:

* ``sources``   -- reading raw exports and storing/reading pipeline tables.
* ``functions`` -- column-level helpers (trimming, parsing money and dates, rounding).
* ``operators`` -- reusable DataFrame operators (renames, dedup, rules, joins, top-k).
* ``plans``     -- the pipeline tables, reports and analyses as pure DataFrame functions.
* ``streaming`` -- Structured Streaming jobs over the daily order update files.
* ``jobs``      -- runnable jobs taking ``(spark, raw_dir)`` that read the exports,
  build the plans and, where the job stores tables, write them.
"""

__version__ = "0.1.0"
