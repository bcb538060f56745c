"""Column defaults and constraints of the core tables, as row-level expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.entities import Entity
from tallyrail.functions.sql_text import format_literals
from tallyrail.operators.ordered import with_row_index
from tallyrail.operators.records import union_all

INSERTED = "inserted"


def build_check_constraints(entity: Entity) -> dict[str, str]:
    """Return SQL CHECK conditions keyed by column. As in SQL, null values pass."""
    rules = {
        "kind": f"IN ({format_literals(entity.kinds)})",
        "status": f"IN ({format_literals(entity.statuses)})",
        "amount": "> 0",
        "approved_amount": ">= 0",
        "interest_rate": ">= 0",
        "term_months": "> 0",
    }
    return {
        column: f"{column} {rules[field.name]}"
        for column, field in entity.fields.items()
        if field.name in rules
    }


def with_defaults(requests: DataFrame, entity: Entity) -> DataFrame:
    """Fill null status, business date and timestamp columns with their defaults."""
    defaults = {
        "status": f"'{entity.default_status}'",
        "created_at": "submitted_at",
        "updated_at": "submitted_at",
    }
    if "business_date" in entity.columns:
        defaults[entity.columns["business_date"]] = "to_date(submitted_at)"
    return requests.withColumns(
        {
            column: F.expr(f"coalesce({column}, {value})")
            for column, value in defaults.items()
        }
    )


def evaluate_inserts(
    requests: DataFrame, existing_df: DataFrame, entity: Entity, last_id: int
) -> DataFrame:
    """Evaluate insert requests as if they ran sequentially in ``request_id`` order.

    Returns every request with its ``outcome``. Inserted rows hold the values to store, and
    those without an id are assigned sequential ids after ``last_id``.
    """
    id_col = entity.id_column
    validated_df = _with_row_validation(with_defaults(requests, entity), entity)
    rejected_df = validated_df.filter("outcome IS NOT NULL")
    explicit_id_df = validated_df.filter(f"outcome IS NULL AND {id_col} IS NOT NULL")
    missing_id_df = validated_df.filter(f"outcome IS NULL AND {id_col} IS NULL")

    first_requests_df = (
        explicit_id_df.groupBy(id_col)
        .agg(F.min("request_id").alias("request_id"))
        .join(existing_df, id_col, "left_anti")
        .selectExpr("request_id", "true AS is_first")
    )
    key_checked_df = explicit_id_df.join(
        first_requests_df, "request_id", "left"
    ).withColumn("outcome", F.expr(f"IF(is_first, '{INSERTED}', 'duplicate_key')"))
    generated_id_df = with_row_index(missing_id_df, [], ["request_id"]).withColumns(
        {id_col: F.col("row_index") + last_id + 1, "outcome": F.lit(INSERTED)}
    )
    return union_all([rejected_df, key_checked_df, generated_id_df]).select(
        validated_df.columns
    )


def _with_row_validation(requests: DataFrame, entity: Entity) -> DataFrame:
    """Add the first row-level violation as ``outcome``, and truncate trailing spaces past the length limit."""
    max_lengths = {
        column: field.max_length
        for column, field in entity.fields.items()
        if field.max_length
    }
    violations = {
        "too_long": [
            f"length(rtrim({column})) > {length}"
            for column, length in max_lengths.items()
        ],
        "null_value": [
            f"{c} IS NULL"
            for c, field in entity.fields.items()
            if field.required and c != entity.id_column
        ],
    }
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{name}'"
        for name, conditions in violations.items()
    )
    truncated_cols = {
        column: F.substring(column, 1, length) for column, length in max_lengths.items()
    }
    check_failed = " OR ".join(
        f"NOT ({rule})" for rule in build_check_constraints(entity).values()
    )
    return requests.withColumns(
        {"outcome": F.expr(f"CASE {when_clauses} END"), **truncated_cols}
    ).withColumn(
        "outcome",
        F.expr(f"coalesce(outcome, IF({check_failed}, 'check_failed', NULL))"),
    )
