"""cabtrail: trip analytics on Spark.

Loads delivered taxi-trip files into a fact table and answers questions about
it: the busiest drop-off zones of every month, earnings per mile and per trip
with and without a credit-card fee, per-driver and per-vendor views, data
quality checks, zone-border graphs, streaming variants and approximate
answers.  Every analysis is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own operators, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial aggregation before each shuffle.

Layout:

* ``functions``  column expressions shared by every job (month, card fee,
  zone label, report number formats).
* ``operators``  DataFrame transformations (ranking, earnings, destinations,
  drivers, quality, borders, backfill, approximate answers, reports).
* ``sources``    reading the tables, listing landing folders, reconciling
  drifted schemas and replacing tables whole.
* ``plans``      runnable jobs: each takes ``(spark, tables_dir)``, reads
  the tables it needs and returns the answer as a DataFrame.
* ``streaming``  Structured Streaming versions of the load and the analyses.
* ``learning``   Spark ML models trained on the trip table.
"""

__version__ = "0.1.0"
