"""End-to-end pipeline tests: lossless round trips and recovery from a failure in any layer."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyrail.audits.reconciliation import reconcile_core_with_stage
from tallyrail.entities import CREDIT, PAYMENTS, TRANSACTIONS
from tallyrail.plans import drills
from tallyrail.plans.drills import inject_failure_before_write
from tallyrail.plans.export import export_stage
from tallyrail.plans.flow import (
    LayersDisagree,
    reconcile_initial_load,
    initial_load,
    run_end_to_end,
    run_flow,
)
from tallyrail.plans.process import process
from tallyrail.reports.operations import flow_status
from tallyrail.sources.catalog import CORE, WATERMARKS, MESSAGES, OUTCOMES, RAW
from tests.building import (
    core_row,
    envelope,
    marks,
    message,
    minutes_after_noon,
    raw_event,
)
from tests.comparing import collect_rows


def test_edge_case_values_reach_stage_tables_unchanged(spark, bank):
    rows = {
        TRANSACTIONS: core_row(
            TRANSACTIONS,
            2**63 - 1,
            account_id=-(2**63),
            currency='"\\\n',
            created_at=minutes_after_noon(1e-7),
        ),
        PAYMENTS: core_row(
            PAYMENTS,
            1,
            amount=Decimal("9999999999999999.99"),
            currency="",
            execution_date=date(999, 1, 1),
        ),
        CREDIT: core_row(
            CREDIT,
            1,
            currency="😀 \x00",
            interest_rate=Decimal("0.00"),
            term_months=None,
        ),
    }
    for entity, row in rows.items():
        bank.add(CORE[entity], [row])
    staged_rows = collect_rows(bank.run(initial_load), "entity")
    assert [row["event_timestamp"] for row in staged_rows] == [
        rows[e]["created_at"] for e in (CREDIT, PAYMENTS, TRANSACTIONS)
    ]
    assert reconcile_core_with_stage(spark, bank.work_dir).isEmpty()

    bank.add(CORE[CREDIT], [core_row(CREDIT, 2)])
    with pytest.raises(LayersDisagree, match="'core': 4, 'topics': 3"):
        reconcile_initial_load(bank.site())


@pytest.mark.parametrize(
    "failing", [WATERMARKS, RAW, OUTCOMES], ids=lambda table: table.name
)
def test_rerun_after_failure_produces_same_tables(bank, failing):
    bank.add(WATERMARKS, marks(transactions=0, payments=2, credit=0))
    bank.add(
        RAW,
        [
            raw_event(i, PAYMENTS, envelope(PAYMENTS, i, status="FROM_RAW"))
            for i in (1, 2, 3)
        ],
    )
    future_timestamp = minutes_after_noon(10**7)
    bank.add(
        MESSAGES,
        [
            message(
                CREDIT,
                i,
                envelope(PAYMENTS, i, status="FROM_TOPIC"),
                published_at=future_timestamp,
            )
            for i in (2, 3)
        ],
    )
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, i) for i in (1, 2, 3)])

    assert inject_failure_before_write(bank.site(), failing, run_flow)
    staged_rows = collect_rows(bank.run(run_end_to_end), "record_id")
    assert [row["status"] for row in staged_rows] == [
        "FROM_RAW",
        "FROM_TOPIC",
        "CREATED",
    ]
    rerun = run_flow(bank.site())
    assert (
        sum(run.published for run in rerun.extracts),
        rerun.ingest,
        rerun.process,
    ) == (0, (0, 0), (0, 0, 0))


def test_new_message_file_is_ingested_by_next_run(spark, bank):
    def count_pending_messages() -> int:
        return sum(
            row.not_landed for row in flow_status(spark, bank.work_dir).collect()
        )

    bank.add(WATERMARKS, marks())
    assert bank.run(run_end_to_end).isEmpty()
    bank.add(MESSAGES, [message(PAYMENTS, 1, envelope(PAYMENTS, 7))])
    assert count_pending_messages() == 1
    assert [row.record_id for row in bank.run(run_end_to_end).collect()] == [7]
    assert count_pending_messages() == 0


def test_export_writes_plain_parquet_directories_only_for_changed_tables(bank):
    def export_and_list_dirs() -> list[str]:
        export_stage(bank.site())
        return sorted(
            f"{path.parent.name}/{path.name}"
            for path in Path(bank.work_dir).glob("exports/*/*")
        )

    bank.add(
        RAW, [raw_event(i, PAYMENTS, envelope(PAYMENTS, 1, amount=i)) for i in (1, 2)]
    )
    process(bank.site(), 1)
    initial_dirs = export_and_list_dirs()
    assert (
        initial_dirs
        == export_and_list_dirs()
        == [f"stage_{name}/commit=0" for name in ("credit", "payments", "transactions")]
    )
    process(bank.site(), 1)
    assert set(export_and_list_dirs()) - set(initial_dirs) == {
        "stage_payments/commit=1"
    }
    latest_export = pq.read_table(
        Path(bank.work_dir, "exports/stage_payments/commit=1")
    )
    assert latest_export["amount"].to_pylist() == [2]
    assert (
        latest_export.column_names
        == pq.read_table(Path(bank.data_dir, "stage_payments.parquet")).column_names
    )


def test_recovery_drill_fails_if_injected_failure_is_not_triggered(
    spark, bank, monkeypatch
):
    bank.add(WATERMARKS, marks())
    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, 1)])
    monkeypatch.delattr(drills._FailingWarehouse, "write_part")
    with pytest.raises(RuntimeError, match="did not fire"):
        drills.extract_restart_after_stop(spark, bank.data_dir)
