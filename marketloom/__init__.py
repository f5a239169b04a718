"""marketloom: market-data jobs on Spark DataFrames.

The package turns landed vendor responses (daily candles, social sentiment,
live trade frames) into validated, typed tables and keeps the stored daily
tables correct across reruns and backfills.  Everything is a function from
DataFrames to DataFrames; reading and writing stay at the edges so batch and
streaming share the same transforms.

Layout:

* ``functions``  -- scalar Column expressions (time conversions, JSON decoding)
* ``sources``    -- explicit-schema readers, the watchlist and request grids
* ``operators``  -- validation, change computation, alignment, blending, bars
* ``plans``      -- whole jobs taking ``(spark, tables_dir)``
* ``streaming``  -- Structured Streaming jobs over the trade feed
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
