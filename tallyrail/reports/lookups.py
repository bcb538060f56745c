"""Selective reads by account, customer, date and status.

Parquet has no indexes, so the account lookups read *lookup tables*: copies of a stage
table partitioned by month and status, with the files sorted by account. A lookup then
prunes partitions and uses Parquet statistics to skip other accounts' files and pages.

A lookup table is built by :func:`rebuild_lookup_table`, during maintenance or on the first
lookup if it does not exist. All other lookups are read-only: they combine the lookup table
with the stage table's changes since the last rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import CREDIT, PAYMENTS, RECORD_KEY, TRANSACTIONS, Entity
from tallyrail.functions.times import utc
from tallyrail.operators.merging import filter_by_batch_keys
from tallyrail.sources.catalog import LINEAGE_TYPES, STAGE, business_types
from tallyrail.sources.layers import Installation, read_layers
from tallyrail.sources.warehouse import Table, Write

DEFAULT_ACCOUNT = 4400000001

_OTHER_STATUS = "OTHER"
_PARTITION_COLUMN_TYPES = {"month": "date", "status_folder": "string"}
TRANSACTIONS_BY_ACCOUNT = Table(
    "transactions_by_account",
    {**STAGE[TRANSACTIONS].columns, **_PARTITION_COLUMN_TYPES},
    folders=list(_PARTITION_COLUMN_TYPES),
)
PAYMENTS_BY_ACCOUNT = Table(
    "payments_by_account",
    {"account_id": "bigint", **business_types(PAYMENTS), **_PARTITION_COLUMN_TYPES},
    folders=list(_PARTITION_COLUMN_TYPES),
)
LOOKUP_TABLES = {TRANSACTIONS: TRANSACTIONS_BY_ACCOUNT, PAYMENTS: PAYMENTS_BY_ACCOUNT}
_ACCOUNT_ID_EXPRS = {
    TRANSACTIONS: "account_id",
    PAYMENTS: "explode(array_distinct(array(debtor_account, creditor_account)))",
}


def rebuild_lookup_table(deployment: Installation, entity: Entity) -> None:
    """Rebuild the entity's lookup table from its stage table."""
    layers = deployment.layers()
    table = LOOKUP_TABLES[entity]
    snapshot, stage = layers.snapshot, STAGE[entity]
    checkpoint = {
        "files": snapshot.new_files(stage, None).mark,
        "change": snapshot.last_change(stage),
    }
    # Include the id in the sort key so that a hot account is spread over several files.
    sort_columns = [*table.folders, "account_id", entity.id_column]
    sorted_df = (
        _to_lookup_rows(layers.stage(entity), entity)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    deployment.commit(
        layers,
        [Write(table, sorted_df, replace=True)],
        {f"source:{table.name}": checkpoint},
    )


def lookup_account_transactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    account: int = DEFAULT_ACCOUNT,
    first_day: date = date(2025, 9, 15),
    last_day: date = date(2025, 10, 15),
    status: str | None = None,
) -> DataFrame:
    """Return an account's staged transactions booked from ``first_day`` to ``last_day``, optionally filtered by status."""
    deployment = Installation.open(spark, data_dir, work_dir, [STAGE[TRANSACTIONS]])
    transactions_df = _read_current_rows(deployment, TRANSACTIONS)
    return _apply_lookup_filters(
        transactions_df, TRANSACTIONS, account, first_day, last_day, status
    ).drop(*LINEAGE_TYPES, *_PARTITION_COLUMN_TYPES)


def lookup_account_payments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    account: int = DEFAULT_ACCOUNT,
    first_day: date = date(2025, 9, 1),
    last_day: date = date(2025, 10, 15),
    status: str | None = "COMPLETED",
) -> DataFrame:
    """Return the staged payments that an account sent (``out``), received (``in``) or made to itself (``own``).

    The lookup table stores each payment once per account involved, so one scan finds both directions.
    """
    deployment = Installation.open(spark, data_dir, work_dir, [STAGE[PAYMENTS]])
    payments_df = _read_current_rows(deployment, PAYMENTS).filter(
        f"debtor_account = {account:d} OR creditor_account = {account:d}"
    )
    direction = "CASE debtor_account WHEN creditor_account THEN 'own' WHEN account_id THEN 'out' ELSE 'in' END"
    filtered_df = _apply_lookup_filters(
        payments_df, PAYMENTS, account, first_day, last_day, status
    )
    return filtered_df.selectExpr(*PAYMENTS.fields, f"{direction} AS direction")


def lookup_customer_credit(
    spark: SparkSession,
    data_dir: str,
    credit_type: str = "MORTGAGE",
    statuses: Sequence[str] = CREDIT.open_statuses,
) -> DataFrame:
    """Return all staged credit records of customers with a ``credit_type`` application in one of ``statuses``."""
    is_match = (F.col("credit_type") == credit_type) & F.col("status").isin(*statuses)
    credit_df = (
        read_layers(spark, data_dir)
        .stage(CREDIT)
        .select(*CREDIT.fields, is_match.alias("is_match"))
    )
    return filter_by_batch_keys(
        credit_df, credit_df.filter("is_match"), ["customer_id"]
    ).select(credit_df.columns)


def lookup_core_created_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc("2025-10-25"),
    end: datetime = utc("2025-11-01"),
) -> DataFrame:
    """Return the core records of all entities created from ``start`` (inclusive) to ``end`` (exclusive)."""
    records_df = read_layers(spark, data_dir).core_records()
    in_range_df = records_df.filter(
        (F.col("created_at") >= start) & (F.col("created_at") < end)
    )
    return in_range_df.select(
        *RECORD_KEY, "party_id", "amount", "currency", "status", "created_at"
    )


def _read_current_rows(deployment: Installation, entity: Entity) -> DataFrame:
    """Return the current stage rows in the lookup schema, reading unchanged rows from the lookup table when possible."""
    table = LOOKUP_TABLES[entity]
    stage = STAGE[entity]
    if f"source:{table.name}" not in deployment.layers().progress:
        rebuild_lookup_table(deployment, entity)
    snapshot = deployment.warehouse.snapshot()
    checkpoint = snapshot.progress[f"source:{table.name}"]
    new_files = snapshot.new_files(stage, checkpoint["files"])
    if not new_files.intact:
        return _to_lookup_rows(snapshot.read(stage), entity)
    incremental_df = upserted_df = snapshot.written_after(stage, checkpoint["change"])
    if new_files.rows is not None:
        incremental_df = upserted_df.unionByName(
            new_files.rows.join(
                snapshot.written_after(stage, ""), entity.id_column, "left_anti"
            )
        )
    unchanged_df = snapshot.read(table).join(upserted_df, entity.id_column, "left_anti")
    return _to_lookup_rows(incremental_df, entity).unionByName(unchanged_df)


def _to_lookup_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    status = F.col("status")
    derived_columns = {
        "account_id": F.expr(_ACCOUNT_ID_EXPRS[entity]),
        "month": F.trunc(entity.columns["business_date"], "month"),
        "status_folder": F.when(status.isin(*entity.statuses), status).otherwise(
            _OTHER_STATUS
        ),
    }
    return rows.withColumns(derived_columns).select(*LOOKUP_TABLES[entity].columns)


def _apply_lookup_filters(
    rows: DataFrame,
    entity: Entity,
    account: int,
    first_day: date,
    last_day: date,
    status: str | None,
) -> DataFrame:
    predicate = (
        (F.col("account_id") == account)
        & F.col("month").between(first_day.replace(day=1), last_day)
        & F.col(entity.columns["business_date"]).between(first_day, last_day)
    )
    if status is not None:
        status_partition = status if status in entity.statuses else _OTHER_STATUS
        predicate &= (F.col("status_folder") == status_partition) & (
            F.col("status") == status
        )
    return rows.filter(predicate)
