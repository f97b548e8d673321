"""fillmark: price-improvement analytics for decentralised-exchange fills on Spark.

The library loads fills (on-chain settlements) and an exchange trade tape, reduces
the tape to per-millisecond volume-weighted ticks, matches fills to ticks in time
and reports how much better or worse each fill was priced than the market.

Layout:

* ``schemas``      explicit Spark schemas of every stored table
* ``sources``      readers: Parquet tables, fetched JSON pages, CSV, JDBC, paged fetch
* ``functions``    column expressions: epoch clocks, UTC days, prices, symbols
* ``operators``    generic DataFrame operators: de-duplication, VWAP ticks,
                   validity intervals, binned as-of and interval joins, sketches
* ``plans``        the analyses built from those operators
* ``sinks``        partitioned table replacement, keyed merges, JDBC store
* ``streaming``    Structured Streaming versions of the ingest and matching jobs
* ``catalog``      every analysis as a function of (spark, table_root)
"""

__version__ = "0.1.0"
