"""Production-line analytics on Spark: batches, downtime, counters, KPIs and recall tracing."""

__version__ = "0.1.0"
