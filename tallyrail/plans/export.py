"""Export the stage tables as plain Parquet for external tools.

Within a deployment, ``exports/<table>/commit=<n>`` is a Parquet directory holding a full
snapshot of the table, and the highest ``n`` is the current export. Each directory is published
atomically by a rename and is immutable.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import ENTITIES, Entity
from tallyrail.functions.times import FIXED_RUN_TIME
from tallyrail.operators.records import to_records, union_all
from tallyrail.plans.process import BATCH_SIZE, process
from tallyrail.session import run_concurrently
from tallyrail.sources.catalog import LINEAGE_TYPES, RAW, STAGE, STAGE_TABLES
from tallyrail.sources.folders import CommitLog
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Snapshot, Table


def export_stage(deployment: Installation) -> dict[Entity, str]:
    """Export the stage tables that changed since their last export, and return each entity's current export path."""
    snapshot = deployment.warehouse.snapshot()
    return dict(
        zip(
            ENTITIES,
            run_concurrently(
                deployment.spark,
                (partial(_export_table, snapshot, STAGE[e]) for e in ENTITIES),
            ),
        )
    )


def read_exported_records(
    spark: SparkSession, export_paths: dict[Entity, str]
) -> DataFrame:
    """Read the exported tables and union them in the common record schema."""
    tables = {
        entity: spark.read.schema(STAGE[entity].schema).parquet(path)
        for entity, path in export_paths.items()
    }
    return union_all(
        to_records(df.drop(*LINEAGE_TYPES), entity) for entity, df in tables.items()
    )


def export_stage_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Process one batch, then the rest with a run time one minute later; return the exported rows after each run."""
    deployment = Installation.open(spark, data_dir, work_dir, [RAW, *STAGE_TABLES])
    runs = []
    for run_no, batch_size in enumerate((BATCH_SIZE, None), start=1):
        process(deployment, batch_size, now=now + timedelta(minutes=run_no - 1))
        runs.append(
            read_exported_records(spark, export_stage(deployment)).select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
    return union_all(runs)


def _export_table(snapshot: Snapshot, table: Table) -> str:
    export_log = CommitLog(snapshot.spark, f"{snapshot.root}/exports/{table.name}")
    current_state = {
        "files": snapshot.new_files(table, None).mark,
        "change": snapshot.last_change(table),
    }
    last_commit = export_log.last()
    exported_state = (
        export_log.read(last_commit)["state"] if last_commit >= 0 else {"change": ""}
    )
    if (
        exported_state != current_state
        and exported_state["change"] <= current_state["change"]
    ):
        temp_dir = export_log.hidden_folder()
        snapshot.read(table).drop(*LINEAGE_TYPES).write.parquet(temp_dir)
        export_log.commit(last_commit + 1, {"state": current_state}, temp_dir)
    return export_log.folder(export_log.last())
