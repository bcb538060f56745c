"""Tests for decoding and validation against the row-by-row reference implementation. All malformed JSON is synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from tallyrail.entities import CREDIT, ENTITIES, PAYMENTS, TRANSACTIONS, Entity
from tallyrail.operators.decoding import (
    decode_events,
    decode_messages,
    decode_well_formed_messages,
    with_header,
)
from tallyrail.operators.validation import dead_letter_reason, first_error
from tallyrail.sources.catalog import MESSAGES, RAW
from tests import one_by_one
from tests.building import NOON, business, envelope, create_df, message, raw_event
from tests.comparing import collect_rows

# JSON literals to substitute for any field value.
NUMBERS = """0 -0 7 -7 12.9 -12.9 0.5 -0.5 1.0 100.00 1e3 1E+2 125e-1 12.345 -12.345 999.994 999.995 1.005e0 0.0 0e7
    2147483647 2147483647.5 -2147483648 9223372036854775807 9223372036854775808 -9223372036854775808
    9223372036854775807.9 1234567890123456.78 9999999999999999.994 9999999999999999.995 1234567890123456.78e0
    0.004999999999999999999999999 0.99999999999999999999999999999999999999999 1e400 1e-400 1e-999999999
    123456789012345678901234567890 123456789012345678901.0 1234567890123456789012345678901234567890123""".split()
STRINGS = [
    *NUMBERS,
    *(
        "",
        " ",
        " 12 ",
        "+12",
        "-012",
        "1 2",
        "12\n",
        "\t12",
        "1_000",
        "١٢",
        "12.",
        ".5",
        ".",
        "+",
        "1e",
        "e3",
        "1,5",
    ),
    *(
        "NaN",
        "Infinity",
        "0x1f",
        "12d",
        "12|",
        "|12",
        "true",
        "false",
        "null",
        "{}",
        "[1]",
        '"',
        "a;b",
        "=1.00",
    ),
    *(
        "EUR",
        "EUR   ",
        " EUR",
        "EUR\t",
        "EURO",
        "eur",
        "€",
        "😀😀😀",
        "😀😀😀😀",
        "A" * 20,
        "A" * 21,
        "A" * 30 + " ",
    ),
    *("2025-02-28", "2025-02-29", "2024-02-29", "2025-04-31", "0000-01-01"),
    *("2025-9-3", "2025-09", "2025", "03.09.2025"),
    *(
        "2025-09-03T08:15:00",
        "2025-09-03 23:59:59.5-05:30",
        "2025-09-03T08:15:00.123456Z",
        "2025-09-03T08:15",
    ),
    *(
        "2025-09-03T24:00:00",
        "2025-09-03T08:15:60",
        "2025-09-03T08:15:00.1234567",
        "2025-09-03T08:15:00+0200",
    ),
    *(
        "2025-09-03T08:15:00+23:59",
        "2025-09-03T08:15:00-19:00",
        "2025-09-03T08:15:00+24:00",
        "2025-09-03Z",
    ),
    *(
        "2025-02-30T08:15:00+00:00",
        "2025-09-03t08:15:00",
        "2025-09-03\n",
        " 2025-09-03",
        "1500-03-01",
    ),
]
LITERALS = [
    *NUMBERS,
    *map(json.dumps, STRINGS),
    "true",
    "false",
    "null",
    "[]",
    "{ }",
    "[1]",
    '{"a": 1}',
]


def envelope_with_field(entity: Entity, name: str, literal: str) -> str:
    """Return an envelope that overrides a field by appending a duplicate key with the given JSON literal."""
    payload = envelope(entity, 7)
    if name in entity.fields:
        return f'{payload[:-2]}, "{name}": {literal}}}}}'
    return f'{payload[:-1]}, "{name}": {literal}}}'


def assert_decoding_matches_reference(spark, events: list[dict]) -> None:
    events = [{**event, "id": raw_id} for raw_id, event in enumerate(events)]
    decoded_df = decode_events(create_df(spark, events, **RAW.columns)).withColumn(
        "error", first_error()
    )
    for event, row in zip(events, collect_rows(decoded_df, "id"), strict=True):
        error, record = one_by_one.decode_event(event)
        assert (row["error"], row["well_formed"]) == (error, error is None), event[
            "payload"
        ]
        assert {name: row[name] for name in record} == record, event["payload"]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_every_literal_in_every_field(spark, entity):
    fields = [*entity.fields, "event_timestamp", "data"]
    assert_decoding_matches_reference(
        spark,
        [
            raw_event(0, entity, envelope_with_field(entity, name, literal))
            for name in fields
            for literal in LITERALS
        ],
    )


def test_payload_shapes_headers_and_positions(spark):
    valid_payload = envelope(PAYMENTS, 7)
    payloads = [
        *LITERALS,
        json.dumps(json.loads(valid_payload), indent=2, sort_keys=True),
        valid_payload.replace('"amount"', '"\\u0061mount"'),
        valid_payload.replace('"amount"', '"Amount"'),
        valid_payload.replace('"data"', '"data": 5, "data"'),
        f"[{valid_payload}]",
        f" \n{json.dumps(valid_payload)}",
        json.dumps(json.dumps(valid_payload)),
        json.dumps(valid_payload[:-1]),
        json.dumps(valid_payload + " x"),
        json.dumps(valid_payload.replace(": 501", ": 0501")),
    ]
    overrides = [
        *(
            {name: value}
            for name in ("event_id", "event_type")
            for value in (None, "", " ")
        ),
        *(
            {"event_type": name}
            for name in ("payment_created", "PAYMENT_COMPLETED", "CREDIT_APPROVED")
        ),
        *({name: None} for name in ("kafka_topic", "partition_id", "kafka_offset")),
    ]
    events = [raw_event(0, PAYMENTS, payload) for payload in payloads]
    assert_decoding_matches_reference(
        spark,
        events
        + [
            raw_event(0, PAYMENTS, payload, **override)
            for override in overrides
            for payload in (valid_payload, "[]")
        ],
    )


def test_malformed_messages_match_reference(spark):
    rng = random.Random(1)
    valid_payloads = [envelope(entity, 7) for entity in ENTITIES]
    values = [
        None,
        "",
        " ",
        *LITERALS,
        *(
            valid_payloads[0] + suffix
            for suffix in (
                " ",
                " x",
                "]",
                "]}",
                ",1",
                valid_payloads[0],
                ',{"seal":1}]}',
            )
        ),
    ]
    values += [
        "NaN",
        "{'event_id': 1}",
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": 01}',
        '{"a": "\\x"}',
        "\ufeff{}",
        "/**/{}",
    ]
    literals = [
        *LITERALS,
        "9" * 100,
        "9" * 101,
        json.dumps("é" * 100),
        json.dumps("x" * 100 + " "),
    ]
    values += [
        envelope_with_field(CREDIT, name, literal)
        for name in ("event_id", "event_type", "seal", "corrupt")
        for literal in literals
    ]
    for _ in range(1500):
        payload = rng.choice(valid_payloads)
        index = rng.randrange(len(payload))
        values.append(
            payload[:index]
            + rng.choice(["", *'"\\,:{}[] 1e.-|;'])
            + payload[index + rng.randrange(2) :]
        )

    rows = [message(PAYMENTS, offset, value) for offset, value in enumerate(values)]
    messages_df = create_df(spark, rows, **MESSAGES.columns)
    results = (
        collect_rows(transform(messages_df), "kafka_offset")
        for transform in (with_header, decode_messages)
    )
    for row, header_row, decoded_row in zip(rows, *results, strict=True):
        header = one_by_one.header(row["message_value"])
        error, record = one_by_one.decode_event(
            {**row, **header, "payload": row["message_value"]}
        )
        assert {name: header_row[name] for name in header} == header, row[
            "message_value"
        ]
        expected = {**header, **record, "well_formed": error is None}
        assert {name: decoded_row[name] for name in expected} == expected, row[
            "message_value"
        ]


def test_very_large_payloads_match_reference(spark):
    long_strings = ["x" * 10**6, '\\"é\n' * 10**5, " " * 10**5, "0" * 10**5 + "7"]
    extra_fields = ", ".join(f'"extra{i}": {i}' for i in range(20_000))
    payloads = [
        envelope(PAYMENTS, 7, **{name: value})
        for name in ("remarks", "status", "amount")
        for value in long_strings
    ]
    payloads.append(envelope(PAYMENTS, 7).replace("{", f"{{{extra_fields}, "))
    assert_decoding_matches_reference(
        spark,
        [
            raw_event(0, PAYMENTS, payload)
            for payload in [*payloads, *map(json.dumps, payloads)]
        ],
    )


@pytest.mark.parametrize(("excess", "parsed"), [(0, True), (1, False)])
def test_parser_limits_apply_to_unused_fields(spark, excess, parsed):
    depth = 997 + excess
    fields = [
        f'"a": {"1" * (1000 + excess)}',
        f'"{"a" * (49_999 + excess)}": 1',
        f'"a": {"[" * depth}{"]" * depth}',
    ]
    # An array in the envelope forces it through the JSON parser.
    fields += [f'{field}, "b": []' for field in fields]
    payloads = [
        envelope(PAYMENTS, 7).replace("{", f"{{{field}, ", 1) for field in fields
    ]
    events_df = create_df(
        spark,
        [raw_event(i, PAYMENTS, payload) for i, payload in enumerate(payloads)],
        **RAW.columns,
    )
    assert [
        row["well_formed"] for row in collect_rows(decode_events(events_df), "id")
    ] == [True, True, *[parsed] * 4]


def test_values_are_truncated_and_rounded(spark):
    payload = envelope(
        CREDIT,
        12.9,
        requested_amount="-12.345",
        currency="EUR  ",
        term_months=23.5,
        status=5,
    )
    [row] = collect_rows(
        decode_events(create_df(spark, [raw_event(1, CREDIT, payload)], **RAW.columns))
    )
    actual = [
        row[name]
        for name in (
            "record_id",
            "amount",
            "currency",
            "term_months",
            "status",
            "event_timestamp",
        )
    ]
    assert actual == [12, Decimal("-12.35"), "EUR", 24, "5", NOON]


def test_all_validation_errors_are_listed_in_column_order(spark):
    data = business(TRANSACTIONS, "x", amount=None, currency="EURO", status=[])
    payload = json.dumps({"event_timestamp": "", "data": data}, default=str)
    events_df = create_df(spark, [raw_event(1, TRANSACTIONS, payload)], **RAW.columns)
    [row] = collect_rows(
        decode_events(events_df).select("faults", dead_letter_reason().alias("reason"))
    )
    assert [tuple(error.values()) for error in row["faults"]] == [
        ("transaction_id", "invalid"),
        ("amount", "missing"),
        ("currency", "too_long"),
        ("status", "invalid"),
        ("event_timestamp", "invalid"),
    ]
    assert row["reason"] == "missing"


def test_long_error_messages_are_truncated(spark):
    events_df = create_df(
        spark, [raw_event(1, CREDIT, "{}", event_type="é" * 3000)], **RAW.columns
    )
    assert (
        decode_events(events_df).select(first_error()).first()[0]
        == ("Unsupported event type: " + "é" * 3000)[:2000]
    )


def test_entity_filter_matches_unicode_escaped_event_type(spark):
    escaped_payload = envelope(PAYMENTS, 1).replace(
        "PAYMENT_CREATED", "P\\u0041YMENT_CREATED"
    )
    other_entity_payload = envelope(CREDIT, 2, status="PAYMENT_CREATED")
    messages_df = create_df(
        spark,
        [
            message(CREDIT, 1, escaped_payload),
            message(PAYMENTS, 2, other_entity_payload),
        ],
        **MESSAGES.columns,
    )
    assert [
        row["record_id"]
        for row in collect_rows(decode_well_formed_messages(messages_df, PAYMENTS))
    ] == [1]
