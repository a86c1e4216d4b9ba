"""Supplier carbon and energy-cost scorecards on Spark.

The package reads supplier energy surveys, country power statistics and
per-technology cost and emission factors, and turns them into per-supplier
scorecards, rankings and planning reports.  Every job is a lazy DataFrame
plan built from Spark's own functions, so the same code serves ten suppliers
or many millions.

Layout:

* ``sources``   -- fixed schemas, table readers, text-format readers/writers.
* ``functions`` -- Column expressions: number parsing, country keys,
  outlook indicators and the emission/cost formulas.
* ``operators`` -- DataFrame-to-DataFrame steps: cleaning, survey merging,
  joins against country tables, distributed ranking and allocation.
* ``plans``     -- runnable jobs over a folder of tables, ``job(spark, path)``.
* ``streaming`` -- Structured Streaming jobs that keep results current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
