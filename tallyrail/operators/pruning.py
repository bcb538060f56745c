"""Data-skipping predicates for joining a small batch to a large table.

These are range filters on plain columns, so they are pushed down to the Parquet scans. They may
include extra rows but never exclude a match; the subsequent join does the exact filtering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.entities import OFFSET_KEY

# SQL templates, by data type, that render a value as a literal that needs no escaping.
_LITERAL_TEMPLATES = {
    "string": "concat('string(X\\'', hex({}), '\\')')",
    "timestamp": "concat('timestamp_micros(', unix_micros({}), ')')",
    "int": "string({})",
    "bigint": "string({})",
}
# Caps the filter at 8 * 16 ranges, regardless of the number of topics and partitions.
_POSITION_BUCKET_EXPRS = ("pmod(hash(kafka_topic), 8)", "pmod(partition_id, 16)")


def build_range_filter(
    batch: DataFrame, columns: Sequence[str], bucket_exprs: Sequence[str] = ()
) -> Column:
    """Build a predicate that checks each column is between its minimum and maximum in the batch.

    ``bucket_exprs`` are optional SQL expressions that split the batch into a few buckets.
    A row then matches if it is within the ranges of any one bucket.
    """
    dtypes = dict(batch.dtypes)
    bounds = (
        F.expr(_LITERAL_TEMPLATES[dtypes[c]].format(f"{agg}({c})"))
        for c in columns
        for agg in ("min", "max")
    )
    ranges = (
        batch.dropna(subset=columns)
        .groupBy(*map(F.expr, bucket_exprs))
        .agg(F.array(*bounds).alias("ends"))
    )
    template = " AND ".join(
        f"{column} >= {{}} AND {column} <= {{}}" for column in columns
    )
    return F.expr(
        " OR ".join(
            template.format(*row.ends) for row in ranges.collect() if all(row.ends)
        )
        or "false"
    )


def build_offset_range_filter(batch: DataFrame) -> Column:
    """Build a predicate covering the batch's offset range in each bucket of Kafka topics and partitions."""
    return build_range_filter(batch, OFFSET_KEY, _POSITION_BUCKET_EXPRS)
