"""citypanel: municipal waste-service analytics as Spark DataFrame jobs.

The package turns raw exports of a municipal waste service (stored API
responses, citizen incident reports, recycling infrastructure, census cells
and hourly weather) into bronze files, typed silver tables and a dense
day-by-parish gold panel, plus the analytic reports built on them.

Layout:

* ``functions``  Column expressions (name keys, multi-format dates, geodesy).
* ``sources``    Raw table access, file sinks, table replacement and the
                 decoding of stored JSON responses.
* ``operators``  Reusable DataFrame -> DataFrame steps (cleaning, aggregates,
                 the dense panel, spatial matching, clustering, time series).
* ``plans``      The composed jobs: bronze, silver, gold and reports. Every job
                 takes ``(spark, source_dir)`` and returns a DataFrame.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
