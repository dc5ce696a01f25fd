"""Shared Parquet writer settings."""

from pyspark.sql import DataFrame, DataFrameWriter


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression unless the session configures a codec."""
    session_codec = df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", None
    )
    return df.write.option("compression", session_codec or "zstd")
