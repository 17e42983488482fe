"""strata: turn paged, nested JSON record pages into audited history and reporting tables.

The package is organised in layers that mirror the data flow:

* ``strata.functions``  - column expressions (canonical JSON, hashes, JSON paths, times, URLs)
* ``strata.sources``    - reading and writing the landing store, history and report tables
* ``strata.operators``  - ``DataFrame -> DataFrame`` building blocks (bundles, history, silver, gold, ...)
* ``strata.plans``      - end-to-end jobs that read a table folder and return a result
* ``strata.streaming``  - the same work driven by Structured Streaming

Every operator is plain Spark DataFrame code, so Catalyst plans it and Tungsten runs it.
"""

__version__ = "0.1.0"
