"""logpulse: windowed log metrics and error-rate alerts on Spark, for streams and backfills."""

__version__ = "0.1.0"
