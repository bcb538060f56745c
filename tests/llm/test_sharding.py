"""Tests for partitioning documents into shards balanced by byte size."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from tallyrail.llm import sharding
from tallyrail.llm.sharding import shard_documents, sort_key, write_shards
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return a skewed corpus in which a third of the texts are identical and most others appear twice."""
    rng = Random(0)
    return ["é" * 50] * 4000 + [
        f"{i}" + "x" * rng.randrange(200) for i in range(4000)
    ] * 2


@pytest.mark.parametrize("shards", [3, 40])
def test_shard_boundaries_are_within_tolerance_despite_skew(
    spark, texts, shards, monkeypatch
):
    refine_calls = []
    original_refine = sharding._refine
    monkeypatch.setattr(
        sharding,
        "_refine",
        lambda *args: refine_calls.append(1) or original_refine(*args),
    )
    rows = (
        shard_documents(documents(spark, texts), shards, tolerance=0.01)
        .withColumn("key", sort_key())
        .collect()
    )
    rows.sort(key=lambda row: (row.shard, row.slot))
    assert [row.key for row in rows] == sorted(row.key for row in rows) and len(
        refine_calls
    ) <= 5
    sizes = [len(text.encode()) + 16 for text in texts]
    assert sorted((row.doc_id, row["size"]) for row in rows) == list(enumerate(sizes))

    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        rows_by_shard[row.shard].append(row)
        shards_by_text[row.text].add(row.shard)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    boundaries = list(
        accumulate(
            sum(row["size"] for row in rows_by_shard[shard]) for shard in range(shards)
        )
    )
    target_size = boundaries[-1] / shards
    assert all(
        abs(boundary - (i + 1) * target_size) <= 0.01 * target_size
        for i, boundary in enumerate(boundaries)
    )
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [texts[0]]


@pytest.mark.parametrize("doc_id, text", [(7, "the same row again"), (None, None)])
def test_heavily_duplicated_row_is_distributed_across_shards(spark, doc_id, text):
    input_rows = [(doc_id, text)] * 3000 + [(i, f"text {i}") for i in range(6000)]
    ids, texts = zip(*input_rows)
    rows = shard_documents(
        documents(spark, texts, doc_id=ids), 20, tolerance=0.01
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    target_size = sum(row["size"] for row in rows) / 20
    for shard in range(20):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row["size"] for row in shard_rows) == pytest.approx(
            target_size, rel=0.02
        )


def test_shuffles_once_without_python_udfs_and_partitions_output_by_shard(
    spark, texts, tmp_path, capsys
):
    sharded = shard_documents(documents(spark, texts), 2, group="doc_id")
    sharded.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    write_shards(sharded, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    written = spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    assert sorted(written.collect()) == sorted(sharded.collect())
