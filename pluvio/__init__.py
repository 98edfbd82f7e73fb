"""pluvio: rainfall time series on Spark.

Readings from rain gauges (``city``, ``record_ts``, ``rainfall_mm``) are landed
as raw JSON, loaded once per key into a bronze ``readings`` table, checked
against a rule suite and condensed into one trusted value per station and
clock hour (the silver ``hourly`` table).  Everything downstream -- daily
totals, gap-filled series, dry/wet counts, rankings, spells, profiles -- is a
``DataFrame -> DataFrame`` operator built from Spark SQL expressions.

Layout:

- ``pluvio.functions``: column expressions (rounding, JSON parsing, formats).
- ``pluvio.sources``: table access, the raw landing zone and the weather API.
- ``pluvio.operators``: the analytic, ingest and data-quality operators.
- ``pluvio.plans``: multi-step jobs (load, validate, gate, publish, report).
- ``pluvio.streaming``: Structured Streaming versions of the incremental jobs.
- ``pluvio.jobs``: ready-to-run jobs of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
