"""candlewick: market-data analytics on Spark.

Price ticks become OHLCV candles (batch, scheduled refresh and Structured
Streaming); the asset catalogue, users and balances are maintained through
bulk DataFrame mutations; trades roll up into positions, cash and portfolio
value. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own relational primitives, so Catalyst and AQE plan the work.
"""

__version__ = "0.1.0"
