"""Mix sources to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
of its slots to allocate to each source. A source's slots are numbered across all shards and mapped
to its blocks by a pseudorandom permutation, which changes for each pass (*epoch*) over the source.
Joining slots to blocks on the block index gives the output position of each document's word spans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from riskledger.errors import InputError, SettingError
from riskledger.functions.sql import exprs, literal, quoted
from riskledger.llm.arrays import sizes_to_offsets
from riskledger.llm.expressions import SPACE, WORD, let, split_words
from riskledger.llm.positions import assign_offsets, permute_index
from riskledger.llm.tasks import (
    DOC_ID,
    TEXT,
    Batches,
    make_batch,
    map_batches,
    release,
    stored,
)
from riskledger.operators.joins import lookup
from riskledger.session import create_small_dataframe

# Sources are the low-cardinality labels that weights are assigned to. This limit makes it safe to
# build the source table on the driver and broadcast it.
MAX_SOURCES = 200_000


@dataclass(frozen=True)
class Recipe:
    """Settings that control how much is sampled from each source.

    ``weights`` maps sources to weights; omitted sources have weight zero. A plain sequence is
    cycled over the sources in code point order, nulls last. The targets sum to ``share`` of the
    total word count, subject to a limit of ``max_epochs`` passes over each source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 256
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.seed) < 0:
            raise SettingError(
                "A recipe needs weights; they, share and seed must not be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise SettingError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return target word counts sorted by source, redistributing any shortfall by weight."""
        names = sorted(sizes, key=lambda name: (name is None, name))
        if isinstance(self.weights, Mapping):
            weights = {name: Fraction(self.weights.get(name, 0)) for name in names}
        else:
            weights = dict(zip(names, cycle(map(Fraction, self.weights))))
        targets = dict.fromkeys(names, Fraction(0))
        words_left = Fraction(self.share) * sum(sizes.values())
        weight_left = sum(weights.values())
        for name in sorted(
            filter(weights.get, names), key=lambda n: sizes[n] / weights[n]
        ):
            quota = words_left * weights[name] / weight_left
            targets[name] = min(quota, Fraction(self.max_epochs * sizes[name]))
            words_left -= targets[name]
            weight_left -= weights[name]
        return targets


def plan_mixture(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Build the sampling plan, with one row per input row.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``takes`` and
    ``row_key``, the join key back to the input. Sizes count words split on ASCII whitespace.
    ``takes`` lists the sampled spans as (epoch, first_word, n_words, shard, slot, offset in the
    block), and ``taken`` is their total word count. Each source contributes exactly its rounded
    target. The plan depends only on the rows and the recipe, not on input order or partitioning.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Rows with null or duplicate ids count individually.
    Other columns are only used to distinguish rows. Empty input produces an empty plan. Raises
    ``InputError`` if there are more than ``MAX_SOURCES`` sources.
    """
    doc_sizes = docs.selectExpr(
        DOC_ID,
        "CAST(source AS string) AS source",
        f"bigint(size({split_words(TEXT)})) AS size",
        f"xxhash64({recipe.seed}L, bigint(doc_id), {TEXT}) AS place",
        f"{_row_key(docs)} AS row_key",
    )
    doc_sizes = stored(doc_sizes)
    doc_offsets, totals = assign_offsets(
        doc_sizes, ["source"], ["place", "row_key"], "size"
    )
    doc_offsets = stored(doc_offsets)
    release(doc_sizes)
    sources, n_draws = _plan_sources(totals, recipe)
    rows = lookup(doc_offsets, broadcast(sources), "source")
    slots = _build_slots(docs.sparkSession, sources, n_draws, recipe)
    allocations = _allocate_rows_to_slots(
        rows.filter("size > 0"), slots, recipe.block_words
    )
    return (
        # An empty text has the same start offset as the next one, so the join key includes size.
        lookup(rows, allocations, "source_number", "start", "size")
        .withColumn("takes", expr("coalesce(takes, array())"))
        .withColumn(
            "taken", expr("aggregate(takes, 0L, (sum, take) -> sum + take.n_words)")
        )
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "takes",
            "row_key",
        )
    )


def mixed_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the mixture from ``plan_mixture`` as one row per sampled document and epoch.

    Partially sampled texts are reduced to the sampled words, and ``n_chars`` is updated if present.
    All other columns are unchanged. Rows are sorted in mixture order: by the shard, slot and offset
    of the first sampled word.
    """
    words_with_whitespace = (
        f"regexp_extract_all(row.text, {literal(f'{WORD}{SPACE}*')}, 0)"
    )
    spans = (
        "transform(takes, _t -> slice(_words, int(_t.first_word) + 1, int(_t.n_words)))"
    )
    sampled_text = let(
        "_words", words_with_whitespace, f"array_join(flatten({spans}), '')"
    )
    is_fully_sampled = "aggregate(takes, 0L, (sum, take) -> sum + take.n_words) = size"
    updates = {
        "text": "coalesce(cut, row.text)",
        "n_chars": "nvl2(cut, length(cut), row.n_chars)",
    }
    return (
        _join_allocations(docs, recipe)
        .selectExpr("*", "explode(array_distinct(takes.epoch)) AS epoch")
        .selectExpr("row", "size", "filter(takes, take -> take.epoch = epoch) AS takes")
        .selectExpr(
            "row",
            "takes[0] AS first",
            f"if({is_fully_sampled}, NULL, {sampled_text}) AS cut",
        )
        .orderBy("first.shard", "first.slot", "first.offset")
        .selectExpr(
            *(
                f"{updates.get(c, 'row.' + quoted(c))} AS {quoted(c)}"
                for c in docs.columns
            )
        )
    )


def mixed_blocks(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the mixture from ``plan_mixture`` as one row per block.

    The columns are ``shard``, ``slot``, ``source`` and ``words``. Only a source's last block and
    the block that reaches its target can have fewer than ``block_words`` words.
    """
    span_words = "slice(words, int(first_word) + 1, int(n_words))"
    return (
        _join_allocations(docs, recipe)
        .selectExpr("row.source", f"{split_words('row.text')} AS words", "takes")
        .selectExpr("source", "words", "inline(takes)")
        .groupBy("shard", "slot", "source")
        .agg(
            *exprs(
                f"sort_array(collect_list(struct(offset, {span_words} AS words))) AS parts"
            )
        )
        .selectExpr("shard", "slot", "source", "flatten(parts.words) AS words")
    )


def _row_key(docs: DataFrame) -> str:
    """Return a SQL expression that identifies a row by a 128-bit hash of all its columns."""
    non_text_columns = ", ".join(
        quoted(name) for name in docs.columns if name != "text"
    )
    return f"unhex(md5(concat(to_json(struct({non_text_columns})), {TEXT})))"


def _join_allocations(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Join each sampled ``row`` to its allocations, reusing the deduplication shuffle."""
    keyed_docs = docs.selectExpr("struct(*) AS row", f"{_row_key(docs)} AS row_key")
    plan = (
        plan_mixture(docs, recipe)
        .filter("taken > 0")
        .select("row_key", "size", "takes")
    )
    return keyed_docs.dropDuplicates(["row_key"]).join(plan, "row_key")


def _plan_sources(totals: DataFrame, recipe: Recipe) -> tuple[DataFrame, np.ndarray]:
    """Return the numbered sources with their targets, and how many blocks to draw from each."""
    sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise InputError(
            f"There are over {MAX_SOURCES} sources; group them before mixing"
        )
    rows, n_draws = [], []
    for source_number, (name, target) in enumerate(recipe.targets(sizes).items()):
        n_blocks = -(-sizes[name] // recipe.block_words)
        full_epochs, remainder = divmod(round(target), max(sizes[name], 1))
        n_draws.append(full_epochs * n_blocks - (-remainder // recipe.block_words))
        rows.append(
            (name, source_number, sizes[name], n_blocks, float(target), round(target))
        )
    ddl = """source string, source_number int, source_size long, n_blocks long,
             target double, goal long"""
    return create_small_dataframe(totals.sparkSession, rows, ddl), np.array(
        n_draws, np.int64
    )


def _build_slots(
    spark: SparkSession, sources: DataFrame, n_draws: np.ndarray, recipe: Recipe
) -> DataFrame:
    """Build one row per shard and slot, with its source, epoch, block and capacity in words."""
    n_shards = -(-int(n_draws.sum()) // recipe.shard_blocks)
    counts = map_batches(
        spark.range(n_shards),
        partial(_sample_shards, n_draws, recipe),
        "shard long, n_slots long, source_number int, count long, first_draw long, first_slot long",
    )
    # Only full blocks are permuted; a source's trailing partial block stays last in each epoch.
    n_full_blocks = f"(source_size DIV {recipe.block_words})"
    permuted_block = permute_index(
        "turn", n_full_blocks, f"{recipe.seed}L, source_number, epoch"
    )
    return (
        counts.join(broadcast(sources), "source_number")
        .selectExpr("*", "explode(sequence(0, count - 1)) AS k")
        .selectExpr("*", "first_draw + k AS draw")
        .selectExpr("*", "draw DIV n_blocks AS epoch", "draw % n_blocks AS turn")
        .selectExpr(
            "shard",
            f"{permute_index('first_slot + k', 'n_slots', f'{recipe.seed}L, shard')} AS slot",
            "source_number",
            "epoch",
            f"if(turn < {n_full_blocks}, {permuted_block}, turn) AS block",
            f"least({recipe.block_words}, goal - epoch * source_size - turn * {recipe.block_words})"
            " AS room",
        )
    )


def _sample_shards(n_draws: np.ndarray, recipe: Recipe, batches: Batches) -> Batches:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            first_draws, counts = sample_shard_counts(
                n_draws, recipe.shard_blocks, shard, recipe.seed
            )
            (sampled_sources,) = counts.nonzero()
            yield make_batch(
                shard=pa.repeat(shard, len(sampled_sources)),
                n_slots=pa.repeat(int(counts.sum()), len(sampled_sources)),
                source_number=pa.array(sampled_sources, pa.int32()),
                count=pa.array(counts[sampled_sources]),
                first_draw=pa.array(first_draws[sampled_sources]),
                first_slot=pa.array(sizes_to_offsets(counts)[sampled_sources]),
            )


def sample_shard_counts(
    n_draws: np.ndarray, shard_blocks: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source counts of the blocks drawn by all earlier shards and by this shard.

    A shard's counts are multinomial, conditioned on the counts of all shards summing to
    ``n_draws``. The shard range is repeatedly bisected, with each draw randomly assigned to one
    half, so any shard can be computed independently in O(log n_shards) steps.
    """
    prior_counts = np.zeros_like(n_draws)
    counts = n_draws
    low = 0
    high = -(-int(n_draws.sum()) // shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        n_slots = (middle - low) * shard_blocks
        left_counts = rng.binomial(counts, n_slots / counts.sum())
        while deficit := n_slots - left_counts.sum():
            movable = counts - left_counts if deficit > 0 else left_counts
            moved = rng.multinomial(abs(deficit), movable / movable.sum())
            left_counts += np.sign(deficit) * np.minimum(moved, movable)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            prior_counts = prior_counts + left_counts
            counts = counts - left_counts
    return prior_counts, counts


def _allocate_rows_to_slots(
    rows: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join rows to slots by source and block, and collect each row's sampled spans.

    Spark cannot estimate the number of slots per shard, so a merge hint prevents broadcasting them.
    """
    blocks = f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    return (
        rows.selectExpr("source_number", "start", "size", f"explode({blocks}) AS block")
        .join(slots.hint("merge"), ["source_number", "block"])
        .selectExpr(
            "*",
            f"greatest(start, block * {block_words}) AS begin",
            f"least(start + size, block * {block_words} + room) AS end",
        )
        .filter("end > begin")
        .groupBy("source_number", "start", "size")
        .agg(*exprs(f"""sort_array(collect_list(struct(
                        epoch, begin - start AS first_word, end - begin AS n_words, shard, slot,
                        begin % {block_words} AS offset))) AS takes"""))
    )
