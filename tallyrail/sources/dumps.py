"""Topic dumps: JSON Lines files with one message per line, partitioned by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import LOG_ORDER_COLUMNS
from tallyrail.sources.catalog import MESSAGES

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_dump(messages_df: DataFrame, dump_dir: str) -> None:
    """Write messages to a new directory, preserving nulls and microsecond precision."""
    json_line = F.to_json(
        F.struct(*MESSAGES.columns),
        {"timestampFormat": _TIME_FORMAT, "ignoreNullFields": "false"},
    )
    messages_df.select(
        json_line, F.col("kafka_topic").alias("topic")
    ).write.partitionBy("topic").text(dump_dir)


def read_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Parse each line into a message or an ``unreadable_line``, with its source path in ``dump_file``.

    A line is unreadable if it is not valid JSON for the schema or lacks its Kafka position or timestamp.
    """
    lines_df = spark.read.text(dump_dir, recursiveFileLookup=True).filter(
        "trim(value) != ''"
    )
    message = F.from_json(
        "value",
        f"{MESSAGES.schema}, corrupt string",
        {"columnNameOfCorruptRecord": "corrupt"},
    )
    parsed_df = lines_df.select(
        "value",
        F.col("_metadata.file_path").alias("dump_file"),
        F.inline(F.array(message)),
    )
    is_valid = " AND ".join(
        ["corrupt IS NULL", *(f"{column} IS NOT NULL" for column in LOG_ORDER_COLUMNS)]
    )
    return parsed_df.selectExpr(
        *MESSAGES.columns,
        "dump_file",
        f"IF({is_valid}, NULL, value) AS unreadable_line",
    )
