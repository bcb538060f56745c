"""Convert rows between entity-specific schemas and the common record schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import BUSINESS_COLUMNS, BUSINESS_FIELDS, ENTITY_BY_NAME, Entity
from tallyrail.functions.sql_text import format_literals


def to_records(rows: DataFrame, entity: Entity) -> DataFrame:
    """Convert an entity's rows to the common record schema, passing non-business columns through."""
    field_exprs = (
        f"CAST({entity.columns.get(field.name, 'NULL')} AS {field.sql_type}) AS {field.name}"
        for field in BUSINESS_FIELDS
    )
    passthrough_columns = (
        column for column in rows.columns if column not in entity.fields
    )
    return rows.selectExpr(
        f"'{entity.name}' AS entity", *field_exprs, *passthrough_columns
    )


def from_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Select one entity's records and restore its column names; the inverse of :func:`to_records`."""
    field_exprs = (
        f"{field.name} AS {column}" for column, field in entity.fields.items()
    )
    passthrough_columns = (
        column
        for column in records.columns
        if column not in ["entity", *BUSINESS_COLUMNS]
    )
    return records.filter(f"entity = '{entity.name}'").selectExpr(
        *field_exprs, *passthrough_columns
    )


def create_entities_df(spark: SparkSession) -> DataFrame:
    """Return one row per entity, so reports can include entities that have no records."""
    return spark.sql(
        f"SELECT explode(array({format_literals(ENTITY_BY_NAME)})) AS entity"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Map-side partial aggregation makes this safe for hot keys."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.expr(f"struct({', '.join(c for c in rows.columns if c not in keys)})")
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )
