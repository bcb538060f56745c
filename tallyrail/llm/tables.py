"""Read tables from a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrail.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<name>.parquet``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
