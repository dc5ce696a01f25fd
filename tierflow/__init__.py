"""A bronze, silver and gold lakehouse for payment feeds, built on PySpark and Parquet."""

__version__ = "0.1.0"
