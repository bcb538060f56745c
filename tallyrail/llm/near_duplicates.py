"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using HyperMinHash.

Identical shingle sets are first deduplicated into one *node*. Nodes whose sketches match in an
LSH band share a bucket and become candidates. A candidate pair gets an edge if its
collision-corrected estimate passes a lower bound and its exact Jaccard similarity meets the
threshold. Buckets are never expanded into all pairs:

1. A shingle found in only one candidate is *private*. The private shingle count gives an upper
   bound on a node's similarity, which prunes buckets caused only by shared boilerplate.
2. A bucket's *pivot* is the node with the fewest private shingles, and all buckets with the same
   pivot form its *star*. Each node is compared with its best pivot and uses that pivot as its
   *label* if they match. This resolves a group of near-duplicates in linear time.
3. If a star still has several labels, nodes without its most common label are compared with
   all other members, in bounded-size tiles that emit only edges that merge components.

Groups are the connected components of the label graph. They match an all-pairs comparison
unless a similar pair shares no band, which has a probability below 1 in 100,000 at the threshold.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.columns import (
    document_key,
    row_udf,
    make_temp_column_name,
    encode_utf8,
    join_results,
    join_texts,
)
from tallyrail.llm.hashing import hash_ngrams, hash_words
from tallyrail.llm.hyperminhash import (
    NUM_BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    jaccard_lower_bound,
    choose_band_size,
    compute_sketch,
)
from tallyrail.operators.graphs import find_connected_components
from tallyrail.operators.merging import join_aggregate
from tallyrail.scratch import ScratchSpace

THRESHOLD = 0.8
SHINGLE_WORDS = 5
BLOCK_SHINGLES = 1_000_000


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the ``document`` key, ``doc_id``, ``n_shingles``, ``group`` and ``component_id`` for each input row.

    Documents with a similarity of at least ``threshold`` are connected. ``group`` identifies the
    connected component, and ``component_id`` is its minimum ``doc_id``, or null if all IDs are
    null. A text without words matches nothing and has a null ``group``. Each task compares two
    blocks of about ``block_shingles`` shingles at a time; the block size does not affect results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    signature_udf = row_udf(
        partial(_compute_signature, width=width, rows=choose_band_size(threshold)),
        "set_key binary, n_shingles bigint, bands array<bigint>",
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        signatures = documents.select(
            document_key(), signature_udf(encode_utf8()).alias("set")
        ).select("document", "set.*")
        signatures = scratch.store(signatures)
        buckets = scratch.store(_find_shared_buckets(signatures))
        nodes = scratch.store(
            _build_candidate_nodes(documents, signatures, buckets, width)
        )
        stars = scratch.store(
            _build_stars(
                scratch.store(_prune_bucket_members(buckets, nodes, min_similarity)),
                min_similarity,
            )
        )
        labels = scratch.store(_assign_pivot_labels(stars, nodes, min_similarity))
        members = scratch.store(_label_star_members(stars, labels))
        edges = scratch.store(
            _find_tile_edges(members, nodes, min_similarity, block_shingles).union(
                _build_label_edges(labels)
            )
        )
        return scratch.store_result(
            _assign_component_ids(
                signatures, _find_component_roots(nodes, labels, edges), scratch
            )
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row with the minimum ``doc_id`` per group, plus each distinct row without words."""
    groups = near_duplicate_groups(documents, threshold, width)
    min_id_groups = groups.filter("doc_id <=> component_id").groupBy(
        "group", F.expr("IF(group IS NULL, document, NULL)")
    )
    dedup_key = make_temp_column_name()
    representatives = min_id_groups.agg(F.min("document").alias("document")).select(
        "document", F.col("document").alias(dedup_key)
    )
    return (
        join_results(documents, representatives, "inner")
        .dropDuplicates([dedup_key])
        .drop(dedup_key)
    )


def shingle_set(data: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles. A text shorter than ``width`` words is one shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    hashes = hash_words(data.lower().split())
    if not len(hashes):
        return hashes
    shingles = np.sort(hash_ngrams(hashes, min(width, len(hashes))))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def _compute_signature(data: bytes, width: int, rows: int) -> tuple:
    shingles = shingle_set(data, width)
    set_key = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
    return set_key, len(shingles), compute_band_keys(compute_sketch(shingles), rows)


def _serialize_shingles_and_sketch(data: bytes, width: int) -> tuple[bytes, bytes]:
    shingles = shingle_set(data, width)
    return shingles.tobytes(), compute_sketch(shingles).tobytes()


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the (``set_key``, ``band``) pairs for bands shared by more than one shingle set."""
    distinct_sets = signatures.select("set_key", "bands").dropDuplicates(["set_key"])
    members = distinct_sets.select("set_key", F.explode("bands").alias("band"))
    return join_aggregate(
        members,
        members.groupBy("band").count().filter("count > 1"),
        ["band"],
        "left_semi",
    )


def _build_candidate_nodes(
    documents: DataFrame, signatures: DataFrame, buckets: DataFrame, width: int
) -> DataFrame:
    """Return a ``node`` ID and a ``full`` struct of shingles and sketch for each set in a shared bucket."""
    representatives = signatures.groupBy("set_key", "n_shingles").agg(
        F.min("document").alias("document")
    )
    candidates = representatives.join(
        buckets.select("set_key").distinct(), "set_key", "left_semi"
    )
    serialize_udf = row_udf(
        partial(_serialize_shingles_and_sketch, width=width),
        "shingles binary, registers binary",
    )
    return join_texts(candidates, documents).select(
        F.monotonically_increasing_id().alias("node"),
        "set_key",
        "n_shingles",
        serialize_udf("text").alias("full"),
    )


def _prune_bucket_members(
    buckets: DataFrame, nodes: DataFrame, least: Fraction
) -> DataFrame:
    """Add each bucket member's ``private`` shingle count and drop members that cannot meet the threshold."""
    shingles = nodes.selectExpr(
        "node", "full.shingles", "explode(sequence(0, int(n_shingles) - 1)) AS i"
    )
    private_counts = (
        shingles.groupBy(F.expr("xxhash64(substring(shingles, 8 * i + 1, 8))"))
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    node_stats = (
        nodes.drop("full").join(private_counts, "node", "left").fillna(0, ["private"])
    )
    return buckets.join(
        node_stats.filter(_can_meet_threshold(F.lit(0), least)), "set_key"
    ).drop("set_key")


def _can_meet_threshold(other_private_count: Column, least: Fraction) -> Column:
    """Check whether a node could match another that has at least ``other_private_count`` private shingles."""
    max_intersection = F.col("n_shingles") - F.col("private")
    min_union = F.col("n_shingles") + other_private_count
    return max_intersection * least.denominator >= min_union * least.numerator


def _build_stars(members: DataFrame, least: Fraction) -> DataFrame:
    pivots = members.groupBy("band").agg(
        F.min(F.struct("private", "node")).alias("pivot")
    )
    candidates = join_aggregate(members, pivots, ["band"]).filter(
        _can_meet_threshold(F.col("pivot.private"), least)
    )
    return candidates.drop("band").distinct()


def _assign_pivot_labels(
    stars: DataFrame, nodes: DataFrame, least: Fraction
) -> DataFrame:
    best_pivots = stars.groupBy("node").agg(F.min("pivot")["node"].alias("pivot"))
    shingle_sets = nodes.select("node", "full")
    pairs = best_pivots.join(shingle_sets, "node").join(
        shingle_sets.toDF("pivot", "other"), "pivot"
    )
    is_match = row_udf(partial(_is_near_duplicate, least=least), "boolean")(
        "full", "other"
    )
    return pairs.select(
        "node", F.when(is_match, F.col("pivot")).otherwise(F.col("node")).alias("label")
    )


def _build_label_edges(labels: DataFrame) -> DataFrame:
    """Build an edge from each node used as a label to its own label, excluding self-loops."""
    label_nodes = labels.select(F.col("label").alias("node")).distinct()
    return (
        labels.filter("node != label")
        .join(label_nodes, "node", "left_semi")
        .toDF("source", "target")
    )


def _label_star_members(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Label the members of each ``star``, flagging those without its most common label as ``outsider``.

    The pivot's label is unsuitable: a short pivot can fail to match its own star while longer members match each other.
    """
    members = (
        stars.withColumn("star", F.col("pivot.node")).drop("pivot").join(labels, "node")
    )
    label_counts = members.groupBy("star", "label").count()
    most_common_labels = label_counts.groupBy("star").agg(
        F.max(F.struct("count", "label"))["label"].alias("star_label")
    )
    members = join_aggregate(members, most_common_labels, ["star"])
    return members.withColumn("outsider", F.expr("label != star_label")).drop(
        "star_label"
    )


def _find_tile_edges(
    members: DataFrame, nodes: DataFrame, least: Fraction, block_shingles: int
) -> DataFrame:
    """Find edges between labels by comparing each star's ``outsider`` rows with all its members.

    Outsider blocks are numbered first. A tile pairs an outsider block with any later block.
    A later block always exists because no star consists only of outsiders.
    """

    def count_blocks(rows: str) -> Column:
        return F.expr(
            f"ceil(sum(n_shingles + {NUM_BUCKETS}) FILTER (WHERE {rows}) / {block_shingles:d})"
        )

    n_outsider_blocks = count_blocks("outsider").alias("outer")
    n_insider_blocks = count_blocks("NOT outsider").alias("inner")
    block_counts = members.groupBy("star").agg(n_outsider_blocks, n_insider_blocks)
    block_assignments = join_aggregate(
        members, block_counts.filter("`outer` > 0"), ["star"]
    ).withColumn(
        "block",
        F.expr(
            "IF(outsider, pmod(xxhash64(node), `outer`), `outer` + pmod(xxhash64(node), `inner`))"
        ),
    )
    partner_blocks = F.expr(
        "array_remove(sequence(0L, `outer` + IF(outsider, `inner`, 0) - 1), block)"
    )
    tiles = block_assignments.join(nodes.select("node", "full"), "node").select(
        "*", F.explode(partner_blocks).alias("partner")
    )
    tiles = tiles.selectExpr(
        *("star", "least(block, partner) AS low", "greatest(block, partner) AS high"),
        *("label", "outsider", "private", "full.*"),
    )
    return tiles.groupBy("star", "low", "high").applyInArrow(
        lambda tile: _find_spanning_edges(tile, least), "source bigint, target bigint"
    )


def _find_spanning_edges(tile: pa.Table, least: Fraction) -> pa.Table:
    """Return a spanning forest over a tile's labels with the same connectivity as all its similar pairs."""
    tile = tile.sort_by([("outsider", "descending"), ("private", "ascending")])
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(-1, NUM_BUCKETS)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shared_counts = sizes - tile["private"].to_numpy()
    roots = tile["label"].to_numpy().copy()
    sources, targets = [], []
    for i in np.flatnonzero(tile["outsider"].to_numpy()):
        candidate_mask = (roots != roots[i]) & _meets_jaccard_threshold(
            np.minimum(shared_counts, shared_counts[i]), sizes + sizes[i], least
        )
        candidate_indices = i + np.flatnonzero(candidate_mask[i:])
        estimates = estimate_jaccard(
            registers[i],
            registers[candidate_indices],
            sizes[i],
            sizes[candidate_indices],
        )
        for j in candidate_indices[estimates >= jaccard_lower_bound(float(least))]:
            if roots[j] != roots[i] and _verify_exact_jaccard(
                shingle_sets[i], shingle_sets[j], least
            ):
                sources.append(roots[i])
                targets.append(roots[j])
                roots[roots == roots[j]] = roots[i]
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )


def _is_near_duplicate(
    one: Mapping[str, bytes], other: Mapping[str, bytes], least: Fraction
) -> bool:
    shingle_sets = [np.frombuffer(node["shingles"], np.uint64) for node in (one, other)]
    registers = [np.frombuffer(node["registers"], np.uint16) for node in (one, other)]
    estimate = estimate_jaccard(*registers, *map(len, shingle_sets))
    return bool(
        estimate >= jaccard_lower_bound(float(least))
        and _verify_exact_jaccard(*shingle_sets, least)
    )


def _verify_exact_jaccard(
    shingles: np.ndarray, other: np.ndarray, least: Fraction
) -> bool:
    intersection_size = np.count_nonzero(
        other.take(other.searchsorted(shingles), mode="clip") == shingles
    )
    return _meets_jaccard_threshold(
        intersection_size, len(shingles) + len(other), least
    )


def _meets_jaccard_threshold(
    intersection_size: np.ndarray | int, total_size: np.ndarray | int, least: Fraction
) -> np.ndarray | bool:
    return (
        intersection_size * least.denominator
        >= (total_size - intersection_size) * least.numerator
    )


def _find_component_roots(
    nodes: DataFrame, labels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Map each labelled ``set_key`` to its ``root``, the representative node of its connected component."""
    components = find_connected_components(edges).selectExpr(
        "node AS label", "group_id"
    )
    node_roots = labels.join(components, "label", "left").selectExpr(
        "node", "coalesce(group_id, label) AS root"
    )
    return nodes.select("node", "set_key").join(node_roots, "node").drop("node")


def _assign_component_ids(
    signatures: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    document_groups = signatures.join(roots, "set_key", "left").selectExpr(
        "document",
        "document.doc_id",
        "n_shingles",
        "coalesce(string(root), hex(set_key)) AS group",
    )
    document_groups = scratch.store(document_groups)
    min_doc_ids = (
        document_groups.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(F.min("doc_id").alias("first_id"))
    )
    return join_aggregate(document_groups, min_doc_ids, ["group"], "left").selectExpr(
        *document_groups.columns, "IF(group IS NULL, doc_id, first_id) AS component_id"
    )
