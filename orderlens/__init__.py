"""Order analytics on Apache Spark: revenue drivers and delivery failures."""

__version__ = "0.1.0"
