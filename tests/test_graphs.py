"""Tests for the iterative jobs against pure-Python references, on graphs with hubs, cycles and long chains."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from tallyrail.audits.raw_events import resolve_position_conflicts
from tallyrail.entities import PAYMENTS
from tallyrail.operators import graphs
from tallyrail.reports.network import (
    payment_account_groups,
    payment_account_rank,
    trace_payment_reach,
)
from tallyrail.sources.catalog import CORE, RAW, STAGE
from tests.building import (
    NOON,
    core_row,
    envelope,
    minutes_after_noon,
    raw_event,
    stage_row,
)
from tests.comparing import collect_rows


def add_payments(bank, edges: list[tuple]) -> None:
    """Add a completed payment per (debtor, creditor, minute) edge, plus a failed payment that must be ignored."""
    rows = [
        core_row(
            PAYMENTS,
            payment_id,
            debtor_account=src,
            creditor_account=dst,
            created_at=minutes_after_noon(minute),
            status="COMPLETED",
        )
        for payment_id, (src, dst, minute) in enumerate(edges)
    ]
    bank.add(
        CORE[PAYMENTS],
        [
            *rows,
            core_row(
                PAYMENTS, -1, debtor_account=1, creditor_account=9999, status="FAILED"
            ),
        ],
    )


def generate_random_edges(seed: int, num_accounts: int, num_edges: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, rng.randrange(num_accounts), rng.randrange(num_accounts)]),
            rng.randrange(num_accounts),
            rng.randrange(-2, 12),
        )
        for _ in range(num_edges)
    ]


def test_account_groups_match_connected_components(spark, bank):
    chain = random.Random(3).sample(range(1000, 2000), 150)
    edges = [
        *generate_random_edges(3, 300, 200),
        *((src, dst, 0) for src, dst in zip(chain, chain[1:])),
        (-5, -5, 0),
        (7001, 7002, 0),
        (7002, 7001, 0),
    ]
    add_payments(bank, edges)
    components: dict[int, set] = {}
    for src, dst, _ in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = [
        {
            "account_id": account,
            "group_id": min(component),
            "group_size": len(component),
        }
        for account, component in sorted(components.items())
    ]
    assert (
        collect_rows(payment_account_groups(spark, bank.data_dir), "account_id")
        == expected
    )


def test_pagerank_with_sharded_hub(spark, bank, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_LINKS_PER_SHARD", 5)
    edges = [*generate_random_edges(4, 60, 150), (777, 777, 0)]
    add_payments(bank, edges)
    pairs = [(src, dst) for src, dst, _ in edges if src != dst]
    accounts = {account for pair in pairs for account in pair}
    out_degree = Counter(src for src, _ in pairs)
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        contributions = dict.fromkeys(
            accounts,
            sum(scores[account] for account in accounts if account not in out_degree)
            / len(accounts),
        )
        for src, dst in pairs:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }
    assert dict(payment_account_rank(spark, bank.data_dir).collect()) == pytest.approx(
        scores, rel=1e-11
    )


@pytest.mark.parametrize("plain_steps", [0, 100])
def test_reachability_requires_strictly_increasing_payment_times(
    spark, bank, monkeypatch, plain_steps
):
    monkeypatch.setattr(graphs, "STEPS_WITHOUT_SHORTCUTS", plain_steps)
    indirect_path_edges = [
        (1, 500, 9),
        (1, 501, 1),
        (501, 502, 2),
        (502, 500, 3),
        (500, 503, 4),
        (503, 504, 4),
        (1, 505, -1),
    ]
    edges = [*generate_random_edges(5, 120, 200), *indirect_path_edges]
    add_payments(bank, edges)
    reached = {1: (-1, None)}
    for minute, payment_id, src, dst in sorted(
        (minute, payment_id, src, dst)
        for payment_id, (src, dst, minute) in enumerate(edges)
    ):
        if src in reached and reached[src][0] < minute:
            reached.setdefault(dst, (minute, payment_id))
    expected = [
        {
            "account_id": account,
            "reached_at": minutes_after_noon(minute),
            "via_payment_id": payment_id,
        }
        for account, (minute, payment_id) in sorted(reached.items())
        if account != 1
    ]
    assert 503 in reached and not {504, 505} & set(reached)
    assert (
        collect_rows(trace_payment_reach(spark, bank.data_dir, 1, NOON), "account_id")
        == expected
    )
    assert trace_payment_reach(spark, bank.data_dir, 123456, NOON).isEmpty()


def test_reachability_converges_in_few_iterations_on_long_chain(
    spark, bank, monkeypatch
):
    store_spy = Mock(wraps=graphs.ScratchSpace.store_and_measure)
    monkeypatch.setattr(
        graphs.ScratchSpace, "store_and_measure", lambda *args: store_spy(*args)
    )
    monkeypatch.setattr(graphs, "STEPS_WITHOUT_SHORTCUTS", 2)
    add_payments(
        bank, [(account, account + 1, min(account, 1500)) for account in range(1, 2000)]
    )
    reached = collect_rows(
        trace_payment_reach(spark, bank.data_dir, 1, NOON), "account_id"
    )
    assert [tuple(row.values()) for row in reached] == [
        (i + 1, minutes_after_noon(i), i - 1) for i in range(1, 1501)
    ]
    assert store_spy.call_count < 20


def test_conflict_chain_resolution_matches_sequential_upserts(spark, bank):
    rng = random.Random(6)
    record_id_by_offset = {offset: offset for offset in range(400)}
    upserts = [(0, 1000), *((record_id, record_id - 1) for record_id in range(1, 70))]
    upserts += [
        (rng.randrange(70, 420), offset) for offset in rng.sample(range(70, 500), 400)
    ]
    bank.add(
        STAGE[PAYMENTS],
        [
            stage_row(PAYMENTS, record_id, offset)
            for offset, record_id in record_id_by_offset.items()
        ],
    )
    bank.add(
        RAW,
        [
            raw_event(i, PAYMENTS, envelope(PAYMENTS, record_id), kafka_offset=offset)
            for i, (record_id, offset) in enumerate(upserts)
        ],
    )

    expected, freed_by = [], {}
    for raw_id, (record_id, offset) in enumerate(upserts):
        accepted = record_id_by_offset.get(offset, record_id) == record_id
        if offset < 400 and offset != record_id:
            expected.append(
                (raw_id, "payments", record_id, offset, accepted, freed_by.get(offset))
            )
        if accepted:
            for old_offset in [
                old_offset
                for old_offset, owner_id in record_id_by_offset.items()
                if owner_id == record_id and old_offset != offset
            ]:
                freed_by.setdefault(old_offset, raw_id)
                del record_id_by_offset[old_offset]
            record_id_by_offset[offset] = record_id
    assert (
        sorted(map(tuple, resolve_position_conflicts(spark, bank.data_dir).collect()))
        == expected
    )
