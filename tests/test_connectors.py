"""Tests for the JDBC and Kafka connectors, with test doubles replacing the two network calls."""

from __future__ import annotations

from dataclasses import dataclass, field

import pytest

from tallyrail.entities import PAYMENTS
from tallyrail.plans.extract import extract
from tallyrail.sources.broker import Broker, from_kafka_records
from tallyrail.sources.catalog import CORE, WATERMARKS, MESSAGES
from tallyrail.sources.database import Database
from tests.building import core_row, create_df, marks
from tests.comparing import collect_rows


class TempViewDatabase(Database):
    """Test double that runs database queries against Spark temporary views."""

    def load(self, spark, options):
        statement = options.get("query") or f"SELECT * FROM {options['dbtable']}"
        return spark.sql(statement.replace("core.", "live_"))


@dataclass(frozen=True)
class RecordingBroker(Broker):
    waves: list = field(default_factory=list)

    def send(self, records):
        self.waves.append(records.collect())


class FailingBroker(Broker):
    def send(self, records):
        raise TimeoutError("not acknowledged")


@pytest.fixture
def database(spark, bank) -> Database:
    rows = [
        core_row(PAYMENTS, i, debtor_account=1 if i < 9 else i)
        for i in range(10, 0, -1)
    ]
    create_df(spark, rows, **CORE[PAYMENTS].columns).createOrReplaceTempView(
        "live_payments"
    )
    bank.add(WATERMARKS, marks(payments=3))
    return TempViewDatabase("unused")


def test_hot_key_is_published_in_order_in_bounded_batches(bank, database):
    broker = RecordingBroker("unused", messages_per_key_and_wave=2)
    assert extract(bank.site(), [PAYMENTS], database=database, publisher=broker) == [
        ("payments", 7, 3, 10)
    ]
    assert [len(batch) for batch in broker.waves] == [4, 2, 1]
    hot_key_payload_prefixes = [
        record.value.split(",")[0]
        for batch in broker.waves
        for record in batch
        if record.key == "1"
    ]
    assert hot_key_payload_prefixes == [f'{{"event_id": {i}' for i in range(4, 9)]
    assert extract(bank.site(), [PAYMENTS], database=database, publisher=broker) == [
        ("payments", 0, 10, 10)
    ]
    assert len(broker.waves) == 3


def test_watermark_does_not_advance_without_acknowledgement(bank, database):
    with pytest.raises(TimeoutError):
        extract(
            bank.site(),
            [PAYMENTS],
            database=database,
            publisher=FailingBroker("unused"),
        )
    assert bank.site().layers().marks() == {PAYMENTS: 3}


def test_jdbc_partitions_scale_with_id_range_up_to_connection_limit():
    # The URL and password are dummy test values.
    database = Database(
        "jdbc:postgresql://db.invalid/bank",
        {"password": "made-up"},
        4,
        ids_per_connection=100,
    )
    partition_counts = [
        database.range_options(PAYMENTS, 1, last_id)["numPartitions"]
        for last_id in (1, 100, 101, 10**12)
    ]
    assert partition_counts == ["1", "1", "2", "4"]
    assert "made-up" not in repr(database)


def test_broker_options():
    broker = Broker("broker.invalid:9092", {"kafka.security.protocol": "SSL"})
    producer_options = broker.producer_options()
    consumer_options = broker.consumer_options(100)
    assert (
        producer_options["kafka.acks"],
        producer_options["kafka.enable.idempotence"],
    ) == ("all", "true")
    assert (consumer_options["subscribe"], consumer_options["startingOffsets"]) == (
        "core.transactions,core.payments,core.credit",
        "earliest",
    )
    assert (
        producer_options["kafka.security.protocol"]
        == consumer_options["kafka.security.protocol"]
        == "SSL"
    )


def test_converts_kafka_records_to_message_schema(spark):
    records_df = spark.sql(
        """SELECT binary(NULL) AS key, binary('"é"') AS value, 'core.credit' AS topic,
                  2 AS `partition`, 9L AS `offset`, now() AS `timestamp`"""
    )
    messages_df = from_kafka_records(records_df)
    assert dict(messages_df.dtypes) == MESSAGES.columns
    assert list(collect_rows(messages_df)[0].values())[:5] == [
        "core.credit",
        2,
        9,
        None,
        '"é"',
    ]
