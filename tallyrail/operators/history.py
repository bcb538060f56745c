"""Derive version history and detect late events from each record's event order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyrail.entities import BUSINESS_COLUMNS, RECORD_KEY
from tallyrail.operators.ordered import (
    COUNT_FOLLOWING,
    COUNT_PRECEDING,
    RunningAggregate,
    with_running_aggregates,
)
from tallyrail.session import materialize


def versions(events: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per run of a record's consecutive well-formed events with equal business values."""
    state_expr = f"struct({', '.join(BUSINESS_COLUMNS)})"
    with_previous = with_running_aggregates(
        materialize(events.select("id", "received_at", "entity", *BUSINESS_COLUMNS)),
        RECORD_KEY,
        ["id"],
        {
            "previous": RunningAggregate("max", f"struct(id, {state_expr} AS state)"),
            "events_after": COUNT_FOLLOWING,
        },
    )
    changes = materialize(
        with_previous.filter(f"NOT {state_expr} <=> previous.state").drop("previous")
    )
    with_next = with_running_aggregates(
        changes,
        RECORD_KEY,
        ["id"],
        {
            "versions_before": COUNT_PRECEDING,
            "next": RunningAggregate("min", "struct(id, events_after)", after=True),
        },
    )
    return with_next.selectExpr(
        "entity",
        *BUSINESS_COLUMNS,
        "versions_before + 1 AS version_no",
        "id AS from_raw_id",
        "next.id AS to_raw_id",
        "received_at",
        "events_after - coalesce(next.events_after, -1) AS events",
    )


def find_late_events(events: DataFrame) -> DataFrame:
    """Return well-formed events ingested after an event for the same record with a later event time."""
    windowed = with_running_aggregates(
        materialize(events.select("id", *RECORD_KEY, "event_timestamp")),
        RECORD_KEY,
        ["id"],
        {
            "newest_before": RunningAggregate("max", "event_timestamp"),
            "events_after": COUNT_FOLLOWING,
        },
    )
    return windowed.filter("event_timestamp < newest_before").selectExpr(
        "id",
        *RECORD_KEY,
        "event_timestamp",
        "newest_before",
        "events_after = 0 AS is_last",
    )
