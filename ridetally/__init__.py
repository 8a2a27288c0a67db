"""Transit ridership ETL on Spark: from paginated feeds to a warehouse and dashboard metrics."""

__version__ = "0.1.0"
