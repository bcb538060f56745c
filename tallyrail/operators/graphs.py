"""Iterative graph algorithms over edges between accounts or events.

Each iteration is a join and an aggregation checkpointed to shared scratch space. This truncates
the lineage, so losing an executor costs at most one iteration; stale checkpoints are deleted.
Aggregations are partially computed map-side before the shuffle, and adaptive query execution
(AQE) splits joins that are skewed by high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import chain, count, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.operators.merging import join_aggregate
from tallyrail.operators.ordered import RunningAggregate, with_running_aggregates
from tallyrail.scratch import ScratchSpace
from tallyrail.session import cached

MAX_LINKS_PER_SHARD = 100_000
MAX_BROADCAST_FRONTIER = 500_000
STEPS_WITHOUT_SHORTCUTS = 24


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``source``, ``target``) with its component's minimum node ID and size.

    Uses randomized contraction: each iteration merges every node into the node with the lowest
    hash among itself and its neighbours. Any graph shrinks by a constant fraction on average, so
    even a long path takes a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    undirected_expr = "inline(array(struct(source AS node, target AS other), struct(target AS node, source AS other)))"
    mappings = []
    with ScratchSpace(links.sparkSession) as scratch:
        for i in count():
            leader_expr = f"min(least((xxhash64(node, {i}), node AS id), (xxhash64(other, {i}), other AS id))).id"
            mapping = scratch.store(
                links.selectExpr(undirected_expr)
                .groupBy("node")
                .agg(F.expr(leader_expr).alias("leader"))
            )
            mappings.append(mapping)
            contracted = (
                links.join(mapping.toDF("source", "a"), "source")
                .join(mapping.toDF("target", "b"), "target")
                .filter("a != b")
                .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
            )
            prev_checkpoint = links
            links, edge_count = scratch.store_and_measure(
                contracted.distinct(), F.count("*")
            )
            scratch.drop(prev_checkpoint)
            if not edge_count:
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(labels.toDF("leader", "root"), "leader", "left")
            labels = joined.selectExpr("node", "coalesce(root, leader) AS leader")
        labels = scratch.store_result(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_aggregate(labels, components, ["leader"]).drop("leader")


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, weighting edges (``source``, ``target``) by occurrence count.

    The weighted edges are partitioned once and cached, so iterations shuffle only the scores.
    Edges of high-degree nodes are salted into shards, and the node's score is replicated to each.
    """
    weighted = links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    with ScratchSpace(links.sparkSession) as scratch:
        weighted, edge_count = scratch.store_and_measure(weighted, F.count("*"))
        nodes, node_count = scratch.store_and_measure(
            _compute_out_degrees(weighted, edge_count), F.count("*")
        )
        sharded = weighted.join(
            nodes.withColumnRenamed("node", "source"), "source"
        ).selectExpr(
            "source",
            "pmod(xxhash64(target), greatest(shards, 1)) AS shard",
            "target",
            "weight / out_weight AS share",
        )
        scores, checkpoint = (
            nodes.withColumn("score", F.lit(1 / max(node_count, 1))),
            None,
        )
        with cached(
            sharded.repartition("source", "shard").sortWithinPartitions(
                "source", "shard"
            )
        ) as edges:
            for _ in range(iterations if node_count else 0):
                prev_checkpoint = checkpoint
                checkpoint, total_received = scratch.store_and_measure(
                    _propagate_scores(edges, scores), F.sum("received")
                )
                scratch.drop(prev_checkpoint)
                # Distribute teleport and dangling-node mass uniformly so the scores sum to 1.
                base_score = (1 - damping * total_received) / node_count
                scores = checkpoint.selectExpr(
                    "node",
                    "shards",
                    f"{base_score!r}D + {damping!r}D * received AS score",
                )
        scratch.keep(nodes if checkpoint is None else checkpoint)
    return scores.select("node", "score")


def find_earliest_arrivals(links: DataFrame, origin: int, start: datetime) -> DataFrame:
    """Return the earliest ``arrival`` at each ``node`` reachable by a path with strictly increasing timestamps.

    Edges have ``source``, ``target``, ``at`` and ``link_id``; an arrival is the ``at`` and
    ``link_id`` of a path's last edge. Each iteration expands only the frontier of nodes whose
    arrival just improved, until it is empty. If convergence is slow, jump pointers that double
    in length each iteration are also followed, to avoid traversing long paths edge by edge.
    Every jump pointer represents a valid path, so the result is unaffected.
    """
    edges = links.filter(
        (F.col("at") >= start)
        & (F.col("target") != origin)
        & (F.col("source") != F.col("target"))
    )
    min_arrival = F.expr("min(struct(arrival, improved)) AS best")
    with ScratchSpace(links.sparkSession) as scratch:
        edges = scratch.store(
            edges.selectExpr(
                "source", "at", "target AS node", "struct(at, link_id) AS arrival"
            )
        )
        candidates = edges.filter(F.col("source") == origin).selectExpr(
            "node", "arrival", "true AS improved"
        )
        jump_pointers = chain(
            repeat(None, STEPS_WITHOUT_SHORTCUTS), _iter_jump_pointers(edges, scratch)
        )
        visited = None
        while True:
            prev_checkpoint, earliest = visited, candidates.groupBy("node").agg(
                min_arrival
            ).select("node", "best.*")
            visited, frontier_size = scratch.store_and_measure(
                earliest, F.count_if("improved")
            )
            scratch.drop(prev_checkpoint)
            if not frontier_size:
                return scratch.keep(visited).drop("improved")
            frontier = visited.filter("improved").selectExpr(
                "node AS source", "arrival.at AS since"
            )
            if frontier_size <= MAX_BROADCAST_FRONTIER:
                frontier = F.broadcast(frontier)
            expanded = (
                edges.join(frontier, "source")
                .filter("at > since")
                .select("node", "arrival")
            )
            if (jumps := next(jump_pointers)) is not None:
                expanded = expanded.union(
                    jumps.join(visited, "arrival").select("ahead.node", "ahead.arrival")
                )
            candidates = expanded.selectExpr("*", "true AS improved").union(
                visited.selectExpr("node", "arrival", "false")
            )


def propagate_to_ancestors(forest: DataFrame) -> DataFrame:
    """Return the ``id`` of every row that is ``marked`` or has a marked descendant via ``parent`` pointers.

    Uses pointer jumping, so a chain of n rows takes O(log n) iterations.
    """
    with ScratchSpace(forest.sparkSession) as scratch:
        checkpoint = None
        while True:
            prev_checkpoint = checkpoint
            checkpoint, pending_count = scratch.store_and_measure(
                forest, F.expr("count_if(marked AND parent IS NOT NULL)")
            )
            scratch.drop(prev_checkpoint)
            if not pending_count:
                return scratch.keep(checkpoint).filter("marked").select("id")
            parents_to_mark = (
                checkpoint.filter("marked")
                .selectExpr("parent AS id", "true AS hit")
                .distinct()
            )
            parents = checkpoint.selectExpr("id AS parent", "parent AS grandparent")
            jumps = checkpoint.join(parents, "parent").select("id", "grandparent")
            forest = (
                checkpoint.join(parents_to_mark, "id", "left")
                .join(jumps, "id", "left")
                .selectExpr(
                    "id", "marked OR hit IS NOT NULL AS marked", "grandparent AS parent"
                )
            )


def _iter_jump_pointers(edges: DataFrame, scratch: ScratchSpace) -> Iterator[DataFrame]:
    """Yield pointers from each ``arrival`` to the one 1, 2, 4, ... hops ahead, always taking the next departure."""
    # On timestamp ties, departures sort before arrivals so that only strictly later edges are followed.
    departures = edges.selectExpr(
        "source AS here",
        "at",
        "0 AS turn",
        "arrival",
        "struct(arrival, node) AS leads_to",
    )
    arrivals = edges.selectExpr("node", "at", "1", "arrival", "NULL")
    timeline = departures.union(arrivals).withColumn(
        "link_id", F.col("arrival.link_id")
    )
    aggregates = {"ahead": RunningAggregate("min", "leads_to", after=True)}
    jumps = with_running_aggregates(
        timeline, ["here"], ["at", "turn", "link_id"], aggregates
    ).filter("turn = 1")
    while True:
        jumps = scratch.store(
            jumps.select("arrival", "ahead").filter("ahead IS NOT NULL")
        )
        yield jumps
        midpoints = jumps.selectExpr("arrival", "ahead.arrival AS middle")
        jumps = midpoints.join(jumps.withColumnRenamed("arrival", "middle"), "middle")


def _compute_out_degrees(weighted: DataFrame, edge_count: int) -> DataFrame:
    """Return each node's weighted out-degree and the number of shards its outgoing edges need."""
    parallelism = weighted.sparkSession.sparkContext.defaultParallelism
    shard_size = min(MAX_LINKS_PER_SHARD, edge_count // (8 * parallelism) + 1)
    endpoints = weighted.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    shard_count = F.ceil(F.count("weight") / shard_size)
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), shard_count.alias("shards")
    )


def _propagate_scores(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum each node's incoming score contributions as ``received``."""
    shard_expr = "explode(sequence(0, shards - 1)) AS shard"
    replicated_scores = nodes.filter("shards > 0").selectExpr(
        "node AS source", shard_expr, "score"
    )
    contributions = links.join(replicated_scores, ["source", "shard"]).selectExpr(
        "target", "0L", "score * share"
    )
    combined = nodes.selectExpr("node", "shards", "0D AS received").union(contributions)
    return combined.groupBy("node").agg(
        F.expr("max(shards) AS shards"), F.expr("sum(received) AS received")
    )
