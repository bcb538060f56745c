"""Compare results as bags of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyrail.cross_check import connect, sql_for


def rows_of(frame: DataFrame, *order: str) -> list[dict]:
    """The rows as dictionaries with UTC timestamps, sorted by the ``order`` columns."""
    return sorted(
        frame.toArrow().to_pylist(), key=lambda row: [row[column] for column in order]
    )


def differences(actual: pa.Table, expected: pa.Table) -> dict:
    """What tells two tables apart, with a few rows as examples; empty if they agree."""
    if actual.column_names != expected.column_names:
        return {"columns": actual.column_names, "expected": expected.column_names}
    got, wanted = _bag(actual), _bag(expected)
    sides = {"unexpected": got - wanted, "missing": wanted - got}
    return {
        name: (rows.total(), sorted(rows, key=repr)[:3])
        for name, rows in sides.items()
        if rows
    }


def sql_result(job: Callable, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql_for(job)).to_arrow_table()


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    assert differences(result.toArrow(), sql_result(job, data_dir)) == {}


def _bag(table: pa.Table) -> Counter:
    columns = (
        [f"{v:.10g}" if isinstance(v, float) else v for v in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns))
