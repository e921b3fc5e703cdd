"""Near-duplicate clustering using MinHash LSH with tensored banding and exact verification.

Each distinct text gets m half keys, and every pair of them is the key of one hash table. That gives
m (m - 1) / 2 tables from the minhashes of only m half bands: 378 tables from 112 minhashes by
default, where independent bands would require 3,024.

Buckets are never expanded into all pairs. Members are first verified against the bucket's smallest
node (its leader), which resolves a group of duplicates of any size. In buckets that still span
multiple components, a prefix filter prunes false positives by requiring texts to share one of their
rarest shingles. Texts in short posting lists are verified pairwise. Those in long posting lists are
pooled around their largest component and partitioned into bounded tiles, each of which emits only
the edges that connect different components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskledger.functions.sql import exprs, literal
from riskledger.llm.components import connected_components, merge_roots
from riskledger.llm.expressions import WORD
from riskledger.llm.minhash import (
    Similarity,
    compute_half_keys,
    intersection_sizes,
    shingle_sets,
)
from riskledger.llm.prefix_filter import find_candidate_pairs, prefix_postings
from riskledger.llm.tasks import (
    DOC_ID,
    TEXT,
    Batches,
    make_batch,
    split_batches_by_bytes,
    map_batches,
    release,
    stored,
)
from riskledger.operators.joins import lookup

_DIGEST = f"substring(unhex(sha2({TEXT}, 256)), 1, 16) AS digest"
_BATCH_BYTES = 1 << 19
# Verify each text against this many bucket leaders first; the rest must pass the prefix filter.
_LEADERS_TRIED = 3
# Posting lists up to this length are expanded into pairs; longer ones are processed in tiles.
_FEW_LISTED = 16
_BLOCK_MEMBERS = 1024
_BLOCK_SHINGLES = 1 << 20


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the
    smallest id in the component, and ``kept`` is true if it equals the row's id. Texts are split on
    ASCII whitespace, with A to Z lowercased.

    Null texts and texts without words have no shingles and match nothing. Texts are not truncated.
    Every input row produces an output row, including duplicates, and sharing an id does not link
    rows. A null id represents a component only if it has no non-null id. Other columns are ignored.
    Empty input produces an empty result.
    """
    sketches, texts = _cluster_texts(docs, similarity)
    return (
        lookup(sketches.drop("halves"), texts.select("digest", "first"), "digest")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(first.doc_id, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to one row per ``group_near_duplicates`` component, preserving all columns.

    Keeps the row with the smallest id, or exactly one of them on a tie. Rows without words are
    always kept.
    """
    _, texts = _cluster_texts(docs, similarity)
    has_words = f"{TEXT} RLIKE {literal(WORD)}"
    distinct_docs = (
        docs.filter(has_words)
        .selectExpr("struct(*) AS row", DOC_ID, _DIGEST)
        .groupBy("digest")
        .agg(*exprs("min_by(row, struct(doc_id IS NULL, doc_id)) AS row"))
    )
    canonical_docs = distinct_docs.join(
        texts.filter("first.digest = digest"), "digest", "left_semi"
    )
    return canonical_docs.select("row.*").union(docs.filter(f"NOT {has_words}"))


def _cluster_texts(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return per-row MinHash sketches and the clustered distinct texts that contain words.

    Each text's ``first`` column identifies the canonical document of its component.
    """
    hashed_docs = docs.selectExpr(DOC_ID, _DIGEST, f"{TEXT} AS text")
    sketch_schema = "doc_id long, digest binary, n_shingles long, halves array<long>"
    sketches = stored(
        map_batches(hashed_docs, partial(_compute_sketches, similarity), sketch_schema)
    )
    nodes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*exprs("min(doc_id) AS doc_id", "first(halves) AS halves"))
        .selectExpr("monotonically_increasing_id() AS node", "*")
    )
    candidates = stored(
        nodes.drop("halves").join(_find_shared_half_keys(nodes), "node")
    )
    candidate_docs = lookup(hashed_docs, candidates, "digest", "doc_id").filter(
        "node IS NOT NULL"
    )
    sets = map_batches(
        candidate_docs.select("node", "halves", "text").dropDuplicates(["node"]),
        partial(_compute_shingle_batches, similarity),
        "node long, halves array<long>, shingles array<long>",
    )
    sets = stored(sets)
    forest = _cluster_candidates(candidates, sets, similarity.percent)
    release(candidates, sets)
    texts = _with_components(nodes.drop("halves"), forest).selectExpr(
        "*", "struct(doc_id IS NULL AS nameless, doc_id, digest) AS own"
    )
    canonical_docs = texts.groupBy("component").agg(*exprs("min(own) AS first"))
    return sketches, lookup(texts, canonical_docs, "component")


def _compute_sketches(similarity: Similarity, batches: Batches) -> Batches:
    for docs in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = shingle_sets(docs["text"], similarity.shingle_words)
        yield make_batch(
            doc_id=docs["doc_id"],
            digest=docs["digest"],
            n_shingles=pa.array(sets.sizes),
            halves=compute_half_keys(sets, similarity).to_lists(),
        )


def _compute_shingle_batches(similarity: Similarity, batches: Batches) -> Batches:
    for docs in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = shingle_sets(docs["text"], similarity.shingle_words)
        yield make_batch(
            node=docs["node"],
            halves=docs["halves"],
            shingles=sets._replace(values=sets.values.view(np.int64)).to_lists(),
        )


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return the half keys each node shares with others. Only these can form a shared LSH key."""
    half_keys = nodes.selectExpr("node", "explode(halves) AS half")
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    return (
        lookup(half_keys, shared_keys, "half", how="left_semi")
        .groupBy("node")
        .agg(*exprs("sort_array(collect_list(half)) AS halves"))
        .filter("size(halves) > 1")
    )


def _build_lsh_keys(nodes: DataFrame) -> DataFrame:
    """Return one row per node and LSH table, with its ``bucket`` key.

    Spark cannot estimate the exploded row count, so downstream joins use a merge hint.
    """
    other_cols = [name for name in nodes.columns if name != "halves"]
    return (
        nodes.selectExpr("*", "posexplode(halves) AS (place, one)")
        .selectExpr(
            *other_cols,
            "one",
            "explode(slice(halves, place + 2, size(halves))) AS other",
        )
        .selectExpr(*other_cols, "xxhash64(one, other) AS bucket")
    )


def _with_components(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    labelled = lookup(nodes, forest, "node")
    return labelled.selectExpr("*", "coalesce(parent, node) AS component").drop(
        "parent"
    )


def _cluster_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node of its component as ``parent``."""
    forest = connected_components(
        _verified(_find_candidate_parents(candidates), sets, percent)
    )
    unresolved = _find_unresolved_nodes(_with_components(candidates, forest))
    if unresolved.isEmpty():
        release(unresolved)
        return forest
    postings = prefix_postings(sets.drop("halves").join(unresolved, "node"), percent)
    short_lists, long_lists = (
        postings.filter(f"n_listed {op} {_FEW_LISTED}") for op in ("<=", ">")
    )
    pairs = _filter_lsh_collisions(find_candidate_pairs(short_lists), unresolved)
    pools = _build_candidate_pools(unresolved.join(long_lists, "node", "left_semi"))
    edges = map_batches(
        _build_tiles(pools, sets), partial(_link_tiles, percent), forest.schema.toDDL()
    )
    merged_forest = connected_components(
        forest.union(_verified(pairs, sets, percent)).union(edges)
    )
    release(forest, unresolved, postings, pools)
    return merged_forest


def _find_candidate_parents(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with its most frequent bucket leaders as ``parent``.

    Pairs from two-member buckets are always included.
    """
    members = _build_lsh_keys(nodes).select("node", "bucket")
    leaders = members.groupBy("bucket").agg(
        *exprs("min(node) AS parent", "count(*) AS n")
    )
    rank = (
        "row_number() OVER (PARTITION BY node ORDER BY n_buckets DESC, parent) AS rank"
    )
    return (
        lookup(members.hint("merge"), leaders.filter("n > 1"), "bucket")
        .filter("node > parent")
        .groupBy("node", "parent")
        .agg(*exprs("count(*) AS n_buckets", "min(n) AS n_members"))
        .selectExpr("*", rank)
        .filter(f"rank <= {_LEADERS_TRIED} OR n_members = 2")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    node_sets = lookup(
        pairs.select("node", "parent").distinct(),
        sets.select("node", "shingles"),
        "node",
    )
    pair_sets = lookup(
        node_sets, sets.selectExpr("node AS parent", "shingles AS others"), "parent"
    )
    return pair_sets.filter(
        f"""{100 + percent}L * size(array_intersect(shingles, others))
            >= {percent}L * (size(shingles) + size(others))"""
    ).select("node", "parent")


def _find_unresolved_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components.

    Two-member buckets are skipped because they have already been verified.
    """
    members = _build_lsh_keys(nodes).select("node", "component", "bucket")
    is_unresolved = "count(*) > 2 AND min(component) != max(component) AS is_open"
    buckets = members.groupBy("bucket").agg(*exprs(is_unresolved)).filter("is_open")
    unresolved = lookup(members.hint("merge"), buckets, "bucket", how="left_semi")
    return stored(
        nodes.drop("digest", "doc_id").join(
            unresolved.select("node").distinct(), "node"
        )
    )


def _filter_lsh_collisions(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_keys = lookup(pairs, nodes.select("node", "halves"), "node")
    pair_keys = lookup(
        node_keys, nodes.selectExpr("node AS parent", "halves AS others"), "parent"
    )
    return pair_keys.filter("size(array_intersect(halves, others)) >= 2")


def _build_candidate_pools(nodes: DataFrame) -> DataFrame:
    """Assign nodes to pools keyed by ``core``, so that nodes sharing a half key share a pool.

    A half key's core is the largest component with which its nodes share any half key, so a dense
    cluster has only one or two cores.
    """
    sizes = nodes.groupBy("component").agg(
        *exprs("struct(count(*) AS n, component) AS best")
    )
    node_keys = nodes.selectExpr("node", "explode(halves) AS half").hint("merge")
    labels = lookup(nodes, sizes, "component").select("node", "best")
    for _ in range(2):
        node_labels = labels.groupBy("node").agg(*exprs("max(best) AS best"))
        key_labels = (
            node_keys.join(node_labels, "node")
            .groupBy("half")
            .agg(*exprs("max(best) AS best"))
        )
        labels = lookup(node_keys, key_labels, "half")
    cores = labels.selectExpr("node", "best.component AS core").distinct()
    return stored(nodes.drop("halves").join(cores, "node"))


def _build_tiles(pools: DataFrame, sets: DataFrame) -> DataFrame:
    """Partition each pool into tiles: pairs of blocks to compare, at least one of them non-core.

    Members of the core component need not be compared with each other. Non-core blocks are numbered
    from 0, followed by the core blocks.
    """
    weight = f"greatest(n_shingles, {_BLOCK_SHINGLES // _BLOCK_MEMBERS})"
    block_counts = pools.groupBy("core").agg(
        *exprs(
            f"int(ceil(sum(if(component = core, 0, {weight})) / {_BLOCK_SHINGLES})) AS n_outer",
            f"int(ceil(sum(if(component = core, {weight}, 0)) / {_BLOCK_SHINGLES})) AS n_core",
        )
    )
    block = "if(component = core, n_outer + pmod(hash(node), n_core), pmod(hash(node), n_outer))"
    tiles = """array_union(
        transform(sequence(0, least(block, n_outer - 1)), b -> array(b, block)),
        if(block < n_outer, transform(sequence(block, n_outer + n_core - 1), b -> array(block, b)),
           array()))"""
    member = """struct(component, halves, shingles,
                       block = tile[0] AS asks, block = tile[1] AS answers)"""
    unresolved_pools = lookup(pools, block_counts, "core").filter(
        "(n_outer > 0) IS TRUE"
    )
    block_members = unresolved_pools.selectExpr("*", f"{block} AS block")
    return (
        lookup(block_members, sets, "node")
        .selectExpr("*", f"explode({tiles}) AS tile")
        .groupBy("core", "tile")
        .agg(*exprs(f"collect_list({member}) AS members"))
        .select("members")
    )


def _link_tiles(percent: int, batches: Batches) -> Batches:
    """Yield a union-find forest over each tile's components.

    Components are merged when two members share an LSH key and meet the similarity threshold.
    """
    for batch in batches:
        for members in batch["members"]:
            tile = members.values
            left, right = (
                np.flatnonzero(tile.field(side)) for side in ("asks", "answers")
            )
            sizes = np.asarray(tile.field("shingles").value_lengths(), np.int64)
            overlap = intersection_sizes(tile.field("shingles"), left, right)
            is_similar = (100 + percent) * overlap >= percent * np.add.outer(
                sizes[left], sizes[right]
            )
            rows, cols = np.nonzero(
                is_similar
                & (intersection_sizes(tile.field("halves"), left, right) >= 2)
            )
            components, component_indices = np.unique(
                tile.field("component"), return_inverse=True
            )
            endpoints = component_indices[np.stack([left[rows], right[cols]])]
            parents = components[merge_roots(np.arange(len(components)), endpoints)]
            edges = make_batch(node=pa.array(components), parent=pa.array(parents))
            yield edges.filter(components != parents)
