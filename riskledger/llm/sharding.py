"""Deterministically shuffle rows into shards whose row counts differ by at most one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskledger.errors import SettingError
from riskledger.functions.sql import quoted
from riskledger.llm.positions import assign_offsets, permute_index
from riskledger.llm.tasks import stored

DOCUMENT_KEYS = ("doc_id", "text")


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, keys: Sequence[str] = DOCUMENT_KEYS
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Rows are numbered globally by a hash of their ``keys``, then shuffled with a Feistel
    permutation. Position p maps to slot ``p DIV n_shards`` of shard ``p % n_shards``. The result
    depends on the keys and the seed, never on input order or partitioning.

    Every row gets a unique position, even with a null id or null, empty or very long text.
    Duplicate texts are not colocated, and rows with identical keys are ordered arbitrarily among
    themselves. Existing ``shard`` and ``slot`` columns are replaced, and all other columns are
    preserved. Empty input returns an empty result.
    """
    if n_shards < 1 or not keys:
        raise SettingError("Sharding needs at least one shard and one key")
    # xxhash64 skips nulls, so also hash a null indicator for each key.
    hash_args = ", ".join(f"{quoted(key)}, isnull({quoted(key)})" for key in keys)
    keyed_df = df.selectExpr(
        "struct(*) AS row",
        f"xxhash64({hash_args}) AS place",
        f"xxhash64(1, {hash_args}) AS tie_break",
        "1L AS one",
    )
    indexed_df, totals_df = assign_offsets(keyed_df, [], ["place", "tie_break"], "one")
    position = permute_index("start", f"{totals_df.first().total}L", f"{seed:d}L")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed_df.selectExpr("row", f"{position} AS position").selectExpr(
        *(f"row.{quoted(name)}" for name in passthrough_cols),
        f"int(position % {n_shards}) AS shard",
        f"position DIV {n_shards} AS slot",
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write Parquet partitioned by ``shard`` to a new path.

    Within a shard, files sorted by name are in slot order. Each task writes a range of slots, so a
    shard can span many tasks.
    """
    sharded_df = stored(assign_shards(docs, n_shards, seed))
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
