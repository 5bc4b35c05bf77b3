"""Build fixed-interval, per-asset feature time series from scored social and news posts on Spark."""

__version__ = "0.1.0"
