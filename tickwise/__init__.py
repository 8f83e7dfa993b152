"""Market-data ingest, tick derivation and price/volume alerting on Spark.

The package is organised by role:

* ``functions``  - column expressions (strict number parsing, rule matching,
  wire formatting, date ranges).
* ``sources``    - readers and writers for the line tables, delimited text and
  fetched quote payloads.
* ``operators``  - DataFrame -> DataFrame building blocks (decoding, quotes,
  rules, portfolios, alerts, bars, intraday ticks, listings).
* ``plans``      - whole jobs that read a folder of tables and return a result.
* ``streaming``  - Structured Streaming versions of the alerting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

from tickwise._shipping import ship_package_by_value

ship_package_by_value()
