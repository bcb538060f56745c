"""Bulk load the core tables, applying column defaults, constraints and primary keys.

Each request is either ``inserted`` or rejected as ``too_long``, ``null_value``, ``check_failed``
or ``duplicate_key``; a rejection never affects other requests. Rejected requests are stored
unmodified in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import CREDIT, ENTITIES, PAYMENTS, TRANSACTIONS, Entity
from tallyrail.operators.constraints import INSERTED, evaluate_inserts
from tallyrail.session import cached
from tallyrail.sources.catalog import CORE, INSERTS
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Table, Write

RECEIPTS = {
    entity: Table(
        f"{entity.noun}_receipts",
        {"request_id": "bigint", "outcome": "string", **CORE[entity].columns},
    )
    for entity in ENTITIES
}
REJECTED_INSERTS = {
    entity: Table(
        f"refused_{entity.noun}_inserts",
        {**INSERTS[entity].columns, "outcome": "string"},
    )
    for entity in ENTITIES
}


def load(site: Installation, entity: Entity, requests: DataFrame) -> None:
    """Validate and apply insert requests, skipping those with a receipt so that reruns are idempotent."""
    layers = site.layers()
    core_df = layers.core(entity)
    id_column = entity.id_column
    max_id = (
        core_df.select(id_column)
        .union(requests.select(id_column))
        .agg(F.max(id_column))
        .first()[0]
        or 0
    )
    pending_df = requests.join(layers.read(RECEIPTS[entity]), "request_id", "left_anti")
    with cached(evaluate_inserts(pending_df, core_df, entity, max_id)) as outcomes_df:
        if not outcomes_df.count():
            return
        is_inserted = f"outcome = '{INSERTED}'"
        receipt_exprs = (
            f"IF({is_inserted}, {column}, NULL) AS {column}"
            for column in CORE[entity].columns
        )
        rejected_df = outcomes_df.filter(f"NOT {is_inserted}").select(
            "request_id", "outcome"
        )
        writes = [
            Write(CORE[entity], outcomes_df.filter(is_inserted)),
            Write(
                RECEIPTS[entity],
                outcomes_df.selectExpr("request_id", "outcome", *receipt_exprs),
            ),
            Write(REJECTED_INSERTS[entity], requests.join(rejected_df, "request_id")),
        ]
        site.commit(layers, writes)


def load_core_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load transaction insert requests and return each request's outcome and stored row."""
    return _load_insert_requests(spark, data_dir, work_dir, TRANSACTIONS)


def load_core_payments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load payment insert requests and return each request's outcome and stored row."""
    return _load_insert_requests(spark, data_dir, work_dir, PAYMENTS)


def load_core_credit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load credit application insert requests and return each request's outcome and stored row."""
    return _load_insert_requests(spark, data_dir, work_dir, CREDIT)


def _load_insert_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None, entity: Entity
) -> DataFrame:
    site = Installation.open(spark, data_dir, work_dir, [CORE[entity], INSERTS[entity]])
    load(site, entity, site.read(INSERTS[entity]))
    return site.read(RECEIPTS[entity])
