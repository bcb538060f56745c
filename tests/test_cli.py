"""End-to-end tests for the CLI, from installation to running a report."""

from __future__ import annotations

import json

import pytest

from tallyrail.cli import main
from tallyrail.entities import PAYMENTS
from tallyrail.jobs import discover_jobs
from tallyrail.sources.catalog import CORE
from tests.building import core_row


def test_runs_pipeline_steps_and_job_on_same_installation(
    spark, bank, capsys, tmp_path
):
    def run_step(name: str, *options: str) -> object:
        assert main([name, bank.work_dir, *options]) == 0
        return json.loads(capsys.readouterr().out)

    bank.add(CORE[PAYMENTS], [core_row(PAYMENTS, i) for i in (1, 2, 3)])
    assert run_step("install", "--data-dir", bank.data_dir, "--fresh")["adopted"] == [
        "core_credit",
        "core_payments",
        "core_transactions",
    ]
    assert run_step("extract", "--entity", "payments") == [
        {
            "entity": "payments",
            "published": 3,
            "previous_watermark": 0,
            "new_watermark": 3,
        }
    ]
    assert run_step("ingest") == {"landed": 3, "quarantined": 0}
    assert run_step("process", "--batch-size", "2") == {
        "processed": 2,
        "errors": 0,
        "total": 2,
    }
    assert run_step("flow", "--export")["process"]["total"] == 1
    export_path = run_step("export")["payments"]
    assert (
        export_path.endswith("exports/stage_payments/commit=0")
        and spark.read.parquet(export_path).count() == 3
    )
    assert (
        main(["index", bank.work_dir])
        == main(["follow", bank.work_dir, "--state-partitions", "2"])
        == 0
    )

    output_path = str(tmp_path / "found")
    options = ["--account", "502", "--status", "CREATED", "--output", output_path]
    assert main(["lookup_account_payments", bank.work_dir, *options]) == 0
    assert [row.direction for row in spark.read.parquet(output_path).collect()] == [
        "in"
    ] * 3


def test_expected_failure_logs_error_and_returns_nonzero_exit_code(bank, caplog):
    assert main(["extract", bank.work_dir]) == 1
    assert main(["extract_credit", bank.data_dir]) == 1
    assert (
        "Nothing is installed" in caplog.text
        and "Watermark for core.credit was not found" in caplog.text
    )


def test_every_job_has_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "data_dir" in capsys.readouterr().out
