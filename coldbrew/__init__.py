"""coldbrew: restaurant receipt enrichment with daily weather on Apache Spark.

The library matches point-of-sale receipts to the daily weather of their
0.01-degree grid cell, derives net cost and order-size classes, attaches
per-restaurant daily order statistics, exports the result for a file stream
that flags cold-drinks promotions, and counts words of a text stream.
Everything is expressed as DataFrame / SQL / Structured Streaming plans so
that Catalyst and adaptive execution choose the physical strategy.

Subpackages:

* ``functions`` - column expressions (lenient dates, grid rounding, money,
  size classes, tokenisation).
* ``sources``   - declared schemas, readers and writers.
* ``operators`` - DataFrame -> DataFrame building blocks and reports.
* ``plans``     - end-to-end batch jobs (enrichment, incremental merge).
* ``streaming`` - Structured Streaming jobs and idempotent sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
