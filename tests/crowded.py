"""Generate low-cardinality synthetic tables with frequent ties, key collisions and boundary values.

The data is skewed: one account has a third of the rows, one record a quarter of the events, and
one message a third of the deliveries. Some messages are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tallyrail.entities import ENTITIES, ENTITY_BY_NAME, Entity
from tallyrail.functions.times import utc
from tallyrail.sources.catalog import CORE, INSERTS, WATERMARKS, MESSAGES, RAW, STAGE
from tests.building import Bank, marks

_DAYS = (
    "2025-10-01",
    "2025-10-15",
    "2025-10-25",
    "2025-11-01",
    "2025-11-10",
    "2025-12-01",
    "2026-01-01",
)
_MICROS = (
    0,
    0,
    -1,
    1,
    300_000_000,
    600_000_000,
    3_600_000_000,
    3_600_000_001,
    86_400_000_000,
)
_AMOUNTS = (
    "0.01",
    "10.00",
    "10.00",
    "10.00",
    "100.00",
    "100.01",
    "9999999999999999.99",
)


def populate_edge_case_data(bank: Bank, seed: int = 0) -> None:
    generator = _RandomDataGenerator(seed)
    bank.add(WATERMARKS, marks(transactions=900, payments=30, credit=5000))
    for entity in ENTITIES:
        bank.add(
            CORE[entity],
            [
                generator.core_row(entity, i)
                for i in generator.sample(range(-5, 1200), 1100)
            ],
        )
        bank.add(
            INSERTS[entity],
            [
                generator.request(entity, i)
                for i in generator.sample(range(-50, 900), 400)
            ],
        )
        stage_keys = zip(generator.sample(range(120), 100), generator.positions(100))
        bank.add(
            STAGE[entity],
            [
                generator.stage_row(entity, record_id) | offset_key
                for record_id, offset_key in stage_keys
            ],
        )
    raw_ids = generator.sample(range(-100, 10**6), 3000)
    bank.add(
        RAW,
        [
            generator.raw_event(raw_id, offset_key)
            for raw_id, offset_key in zip(raw_ids, generator.positions(3000))
        ],
    )
    messages = [
        generator.message() | offset_key for offset_key in generator.positions(3000)
    ]
    bank.add(
        MESSAGES, messages + generator.choices(messages, k=200) + messages[:1] * 1600
    )


class _RandomDataGenerator(random.Random):
    def rarely(self, edge_cases: list, default: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.05 else default

    def moment(self):
        return utc(self.choice(_DAYS)) + timedelta(microseconds=self.choice(_MICROS))

    def positions(self, count: int) -> list[dict]:
        return [
            {
                "kafka_topic": ENTITIES[n % 3].topic,
                "partition_id": n % 2 * 13,
                "kafka_offset": n // 6,
            }
            for n in self.sample(range(4500), count)
        ]

    def business(self, entity: Entity, record_id: int | None) -> dict:
        values = {
            "record_id": record_id,
            "party_id": self.choice(
                [4400000001, self.randrange(3), self.randrange(40)]
            ),
            "creditor_account": self.choice(
                [4400000001, self.randrange(3), self.randrange(40)]
            ),
            "kind": self.choice(entity.kinds),
            "amount": Decimal(self.rarely(_AMOUNTS, self.choice(_AMOUNTS[:4]))),
            "approved_amount": self.choice([None, Decimal("0.00"), Decimal("7.50")]),
            "currency": self.rarely(["", "eur", "EU ", "€", '"\\'], "EUR"),
            "interest_rate": self.choice([None, Decimal("0.00"), Decimal("999.99")]),
            "term_months": self.choice([None, 1, 2**31 - 1]),
            "status": self.choice(entity.statuses),
            "business_date": self.choice(
                [
                    date(2025, 9, 1),
                    date(2025, 9, 15),
                    date(2025, 10, 15),
                    date(2025, 10, 16),
                ]
            ),
        }
        return {column: values[field.name] for column, field in entity.fields.items()}

    def core_row(self, entity: Entity, record_id: int | None) -> dict:
        return {
            **self.business(entity, record_id),
            "created_at": self.moment(),
            "updated_at": self.moment(),
        }

    def request(self, entity: Entity, request_id: int) -> dict:
        row = self.core_row(
            entity, self.choice([None, 1300, self.randrange(1180, 1230)])
        )
        row["status"] = self.rarely(
            ["", row["status"] + " " * 30, "X" * 21], row["status"]
        )
        row["currency"] = self.rarely(["EUR  ", "EURO"], row["currency"])
        nullable_fields = {
            column: self.rarely([None], value) for column, value in row.items()
        }
        return {
            **nullable_fields,
            "request_id": request_id,
            "submitted_at": self.moment(),
        }

    def stage_row(self, entity: Entity, record_id: int) -> dict:
        row = self.business(entity, record_id)
        row[entity.columns["amount"]] *= self.rarely([0, -1], 1)
        row["status"] = self.rarely(["", row["status"] + " "], row["status"])
        return {**row, "event_timestamp": self.moment(), "loaded_at": self.moment()}

    def envelope(self) -> dict:
        entity_name, record_id = self.choice(
            [("payments", 7), *((e.name, self.randrange(150)) for e in ENTITIES)]
        )
        entity = ENTITY_BY_NAME[entity_name]
        data = _RandomDataGenerator(self.randrange(4) + record_id).business(
            entity, record_id
        )
        data |= self.rarely(
            [
                {column: edge_case}
                for column in data
                for edge_case in (None, "?" * 40, [])
            ],
            {},
        )
        event_time = self.rarely([None, "", 0], self.moment().isoformat())
        event_type = self.rarely([None, "", "OTHER"], self.choice(entity.event_types))
        return {
            "event_id": self.rarely([None, ""], "1"),
            "event_type": event_type,
            "event_timestamp": event_time,
            "data": data,
        }

    def raw_event(self, raw_id: int, offset_key: dict) -> dict:
        envelope = self.envelope()
        payload = json.dumps(envelope, default=str)
        state = {
            "processing_status": self.choice(
                ["NEW", "NEW", "NEW", "PROCESSED", "ERROR", "new"]
            ),
            "received_at": self.moment(),
            "processed_at": self.moment(),
            "error_message": self.choice(["", "lock 12 of ٣4", "😀" * 70]),
        }
        nullable_fields = {
            column: self.rarely([None], value)
            for column, value in (state | offset_key).items()
        }
        return {
            **envelope,
            **nullable_fields,
            "id": raw_id,
            "payload": self.rarely([json.dumps(payload), "[]", "{}"], payload),
        }

    def message(self) -> dict:
        payload = json.dumps(self.envelope(), default=str)
        return {
            "message_key": self.rarely(
                [None, ""], str(self.choice([4400000001, self.randrange(300)]))
            ),
            "message_value": self.rarely(
                [None, "", payload[:-1], json.dumps(payload), "7"], payload
            ),
            "published_at": self.moment(),
        }
