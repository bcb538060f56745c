"""Recovery drills: inject a failure at a job's most critical point, restart it, and return the result.

Each drill runs the regular jobs on real data in an isolated deployment. The injected failure
is a write error on one table, and the restarted run shares no state with the failed run
except the deployment directory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.entities import SUMMARY_COLUMNS, PAYMENTS, RECORD_KEY
from tallyrail.plans.extract import extract
from tallyrail.plans.ingest import ingest
from tallyrail.plans.process import process, with_processed_counts
from tallyrail.sources.catalog import CORE, WATERMARKS, OUTCOMES, RAW
from tallyrail.sources.layers import Installation
from tallyrail.sources.warehouse import Table, Warehouse, Write

log = logging.getLogger(__name__)


class InjectedFailure(Exception):
    """A simulated failure raised during a recovery drill."""


class _FailingWarehouse(Warehouse):
    """A warehouse that raises :class:`InjectedFailure` on writes to one table."""

    def __init__(self, spark: SparkSession, root: str, failing_table: Table):
        super().__init__(spark, root)
        self._failing = failing_table

    def write_part(self, write: Write, folder: str) -> None:
        if write.table is self._failing:
            raise InjectedFailure(f"Stopped before writing {write.table.name}")
        super().write_part(write, folder)


def inject_failure_before_write(
    deployment: Installation, table: Table, job: Callable[[Installation], object]
) -> bool:
    """Run the job with a failure injected before it writes ``table``, and return whether the failure triggered."""
    failing_deployment = Installation(deployment.spark, deployment.root)
    failing_deployment.warehouse = _FailingWarehouse(
        deployment.spark, deployment.root, table
    )
    try:
        job(failing_deployment)
    except InjectedFailure as exc:
        log.info("%s", exc)
        return True
    return False


def extract_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the payments extract between publishing and advancing its watermark, then restart and finish the pipeline.

    Returns the stage table with each payment's raw event count and the final watermark.
    """
    deployment = Installation.start(spark, data_dir, None, [CORE[PAYMENTS], WATERMARKS])
    deployment = _fail_and_restart(
        deployment, WATERMARKS, lambda d: extract(d, [PAYMENTS])
    )
    ingest(deployment)
    process(deployment, None)

    layers = deployment.layers()
    raw_counts = (
        layers.read(RAW)
        .groupBy(F.col("event_id").cast("bigint").alias("payment_id"))
        .count()
    )
    return (
        layers.stage(PAYMENTS)
        .join(raw_counts, "payment_id")
        .selectExpr(
            *PAYMENTS.fields,
            "event_timestamp",
            "`count` AS raw_copies",
            f"{layers.marks()[PAYMENTS]}L AS stored_mark",
        )
    )


def process_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog in three batches, failing and restarting the second after its stage rows are written.

    Returns the staged records, each with its count of events marked as processed.
    """
    deployment = Installation.start(spark, data_dir, None, [RAW])
    batch_bounds = (
        deployment.layers()
        .backlog()
        .agg(F.percentile_approx("id", [1 / 3, 2 / 3]))
        .first()[0]
    )
    first_end_id, second_end_id = batch_bounds or (None, None)
    process(deployment, None, through_id=first_end_id)
    deployment = _fail_and_restart(
        deployment, OUTCOMES, lambda d: process(d, None, through_id=second_end_id)
    )
    process(deployment, None)
    return with_processed_counts(deployment.layers()).select(
        *RECORD_KEY, "raw_id", *SUMMARY_COLUMNS, "events_processed"
    )


def _fail_and_restart(
    deployment: Installation, table: Table, job: Callable[[Installation], object]
) -> Installation:
    """Inject a failure into a job, verify that nothing was committed, and rerun it on the reopened deployment."""
    initial_snapshot = deployment.warehouse.snapshot()
    failed = inject_failure_before_write(deployment, table, job)
    reopened = Installation(deployment.spark, deployment.root)
    if reopened.warehouse.snapshot() != initial_snapshot:
        raise RuntimeError(
            "A stopped step has changed the tables"
            if failed
            else "The stop did not fire"
        )
    job(reopened)
    if failed == (reopened.warehouse.snapshot() == initial_snapshot):
        raise RuntimeError(
            "The restart found nothing to do" if failed else "The stop did not fire"
        )
    return reopened
