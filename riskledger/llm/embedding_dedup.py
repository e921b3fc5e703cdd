"""Exact grouping of near-duplicate embeddings, using int8 dot products with error bounds.

Each label's distinct vectors are hash-partitioned into blocks, and each pair of blocks forms a
tile. Only the int8 codes are replicated to the tiles, where their dot products prune nearly all
pairs with no false negatives. The few candidate vectors are then fetched in full precision, and
only the candidate pairs are recomputed.

Tiles never emit the matching pairs, only each vector's edge count and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskledger.errors import SettingError
from riskledger.functions.sql import exprs
from riskledger.llm.arrays import RaggedArray
from riskledger.llm.components import connected_components, merge_roots
from riskledger.llm.tasks import Batches, make_batch, map_batches, stored
from riskledger.llm.vectors import (
    IS_FINITE,
    VEC_ID,
    QuantisedVectors,
    iter_candidate_pairs,
    normalize_rows,
)
from riskledger.operators.joins import lookup

DEFAULT_COSINE = 0.93

_IS_USABLE = f"label IS NOT NULL AND {IS_FINITE} AND exists(embedding, c -> c != 0)"
_TILE_KEY = ("family", "low", "high")
# Per-vector storage in a block, excluding its codes.
_OVERHEAD_BYTES = 64
_ENTRIES_PER_BATCH = 1 << 18


def group_similar_vectors(
    embeddings: DataFrame, cosine: float = DEFAULT_COSINE, block_bytes: int = 1 << 21
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if they share a ``label`` and the cosine similarity of their ``embedding`` is at
    least ``cosine``. No match is missed. ``component_id`` is the smallest id in the row's connected
    component, and ``kept`` is true if that is the row's own id. Identical vectors are deduplicated
    before comparison. A task holds two blocks of about ``block_bytes`` of codes; larger blocks are
    replicated to fewer tiles.

    A row matches nothing if its label is null, or its vector is null, empty, zero or has a null or
    non-finite entry. Vectors of different dimensions never match. Every input row produces an
    output row, and duplicate rows match each other. ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < cosine <= 1 and block_bytes >= 1):
        raise SettingError(
            "cosine must be above 0 and at most 1, and block_bytes at least 1"
        )
    df = embeddings.selectExpr(
        VEC_ID, "label", f"if({_IS_USABLE}, embedding, NULL) AS vector"
    )
    # With the hash as the leading join key, the join's sort rarely has to compare full vectors.
    df = df.selectExpr("*", "xxhash64(vector) AS hash")
    nodes = stored(
        df.filter("vector IS NOT NULL")
        .groupBy("hash", "label", "vector")
        .agg(*exprs("count(*) AS copies", "min(vec_id) AS first_id"))
        .selectExpr(
            "monotonically_increasing_id() AS node", "*", "size(vector) AS width"
        )
    )
    matches = stored(
        _verify_candidates(
            _find_candidates(_build_quantised_blocks(nodes, block_bytes), cosine),
            nodes,
            cosine,
        )
    )
    forest = connected_components(
        matches.filter("parent < node").select("node", "parent")
    )
    degrees = matches.groupBy("node").agg(*exprs("sum(n_links) AS n_others"))
    node_components = lookup(lookup(nodes, forest, "node"), degrees, "node").selectExpr(
        "*",
        "coalesce(parent, node) AS component",
        "copies - 1 + coalesce(n_others, 0) AS n_links",
    )
    min_ids = node_components.groupBy("component").agg(
        *exprs("min(first_id) AS component_id")
    )
    return (
        lookup(
            df, lookup(node_components, min_ids, "component"), "hash", "label", "vector"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _build_quantised_blocks(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Quantise vectors and group them into blocks per ``family`` (same label and dimension)."""
    n_blocks = (
        f"least(count(*), ceil(count(*) * (width + {_OVERHEAD_BYTES}) / {block_bytes}))"
    )
    groups = nodes.groupBy("label", "width").agg(
        *exprs("min(node) AS family", f"int({n_blocks}) AS n_blocks")
    )
    grouped_nodes = lookup(nodes, groups, "label", "width").drop("label")
    schema = (
        "family long, n_blocks int, node long, codes binary, scale float, margin float"
    )
    return (
        map_batches(grouped_nodes, _quantise_batches, schema)
        .groupBy("family", "n_blocks", *exprs("pmod(hash(node), n_blocks) AS block"))
        .agg(*exprs("collect_list(struct(node, codes, scale, margin)) AS members"))
    )


def _find_candidates(blocks: DataFrame, cosine: float) -> DataFrame:
    """Return each candidate ``node`` per tile, with the ``side`` of the tile it belongs to."""
    low = "min_by(members, block)"
    high = "any_value(if(block > other, members, NULL), true)"
    tiles = (
        blocks.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS other")
        .groupBy(
            "family",
            *exprs("least(block, other) AS low", "greatest(block, other) AS high"),
        )
        .agg(*exprs(f"{low} AS ones", f"{high} AS others"))
    )
    schema = "family long, low int, high int, node long, side int"
    return map_batches(tiles, partial(_filter_tiles, cosine), schema)


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, cosine: float
) -> DataFrame:
    """Return ``n_links`` and the smallest reachable ``parent`` per tile and matched ``node``."""
    tiles = (
        lookup(candidates, nodes.select("node", "copies", "vector"), "node")
        .groupBy(*_TILE_KEY)
        .agg(*exprs("collect_list(struct(node, side, copies, vector)) AS members"))
    )
    schema = "node long, parent long, n_links long"
    return map_batches(tiles.select("members"), partial(_verify_tiles, cosine), schema)


def _quantise_batches(batches: Batches) -> Batches:
    for batch in batches:
        dims = np.asarray(batch["vector"].value_lengths())
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            codes, scales, margins = QuantisedVectors.of(normalize_rows(rows["vector"]))
            yield make_batch(
                **{name: rows[name] for name in ("family", "n_blocks", "node")},
                codes=RaggedArray(
                    codes.ravel(), np.arange(len(rows) + 1) * dim
                ).to_binary(),
                scale=pa.array(scales),
                margin=pa.array(margins),
            )


def _filter_tiles(cosine: float, batches: Batches) -> Batches:
    for tiles in batches:
        for i in range(len(tiles)):
            blocks = [tiles[name][i].values for name in ("ones", "others")]
            for side, nodes in enumerate(
                _screen([b for b in blocks if b is not None], cosine)
            ):
                if len(nodes):
                    tile = {
                        name: pa.repeat(tiles[name][i], len(nodes))
                        for name in _TILE_KEY
                    }
                    yield make_batch(
                        **tile, node=nodes, side=pa.repeat(np.int32(side), len(nodes))
                    )


def _screen(blocks: list[pa.StructArray], cosine: float) -> Iterator[pa.Array]:
    """Return the nodes that pass the int8 prefilter, for each of a tile's one or two blocks."""
    quantised = [
        QuantisedVectors(
            RaggedArray.of_bytes(block.field("codes"))
            .values.view(np.int8)
            .reshape(len(block), -1),
            np.asarray(block.field("scale")),
            np.asarray(block.field("margin")),
        )
        for block in blocks
    ]
    is_candidate = [np.zeros(len(block), bool) for block in blocks]
    for left, right in iter_candidate_pairs(quantised[0], quantised[-1], cosine):
        is_candidate[0][left] = is_candidate[-1][right] = True
    return (
        block.field("node").filter(mask) for block, mask in zip(blocks, is_candidate)
    )


def _verify_tiles(cosine: float, batches: Batches) -> Batches:
    for tiles in batches:
        for tile in tiles["members"]:
            members = tile.values.sort(by="node")
            nodes = np.asarray(members.field("node"))
            copies = np.asarray(members.field("copies"))
            roots = np.arange(len(nodes))
            n_links = np.zeros(len(nodes), np.int64)
            for edges in _verified_pairs(members, cosine):
                np.add.at(n_links, edges.ravel(), copies[edges[::-1].ravel()])
                roots = merge_roots(roots, edges)
            columns = {"node": nodes, "parent": nodes[roots], "n_links": n_links}
            yield pa.record_batch(columns).filter(n_links > 0)


def _verified_pairs(members: pa.StructArray, cosine: float) -> Iterator[np.ndarray]:
    """Verify a tile's candidate pairs in full precision and yield matches as 2 x n index arrays."""
    unit_vectors = normalize_rows(members.field("vector"))
    side = np.asarray(members.field("side"))
    side_indices = [np.flatnonzero(side == side_id) for side_id in np.unique(side)]
    quantised = [QuantisedVectors.of(unit_vectors[indices]) for indices in side_indices]
    chunk_size = max(1, _ENTRIES_PER_BATCH // unit_vectors.shape[1])
    for left, right in iter_candidate_pairs(quantised[0], quantised[-1], cosine):
        pairs = np.stack([side_indices[0][left], side_indices[-1][right]])
        chunks = np.split(pairs, range(chunk_size, len(left), chunk_size), axis=1)
        scores = np.concatenate(
            [np.vecdot(unit_vectors[i], unit_vectors[j]) for i, j in chunks]
        )
        yield pairs[:, scores >= cosine]
