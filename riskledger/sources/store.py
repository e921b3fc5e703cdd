"""Parquet tables with atomic commits.

A commit writes only new folders, followed by an empty marker file that makes them visible. Nothing
is renamed, overwritten or deleted, so a failure at any point leaves the previous state intact,
even on object stores. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskledger.errors import OutputError, SettingError
from riskledger.operators.joins import semi_join, anti_join
from riskledger.operators.key_filter import build_key_filter
from riskledger.operators.ordering import over
from riskledger.session import materialize, run_concurrently, create_small_dataframe
from riskledger.sources import filesystem
from riskledger.sources.schemas import build_cast_exprs, to_ddl
from riskledger.sources.tables import COMPACT_PARQUET_OPTIONS

Load = TypeVar("Load")

# Bucket count for a new store, fixed at the first commit. Aim for a few gigabytes per bucket.
BUCKETS_SETTING = "spark.riskledger.store.buckets"
DEFAULT_BUCKETS = 16
# Above this limit, a task writing to every bucket would create too many small files.
_MAX_BUCKETS_PER_TASK = 32

# Small pages and row groups improve data skipping when a scan filters by client.
_SMALL_BLOCK_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.block.size": 1 << 24,
}


class CommitLog:
    """Log of the completed commits in a folder, each named ``<number>-<attempt>-<tag>``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._markers = filesystem.join(folder, "_commits")

    def names(self) -> list[str]:
        """Return all commit names, oldest first."""
        return filesystem.list_entry_names(self._spark, self._markers)

    def tags(self) -> set[str]:
        return {name.split("-", 2)[2] for name in self.names()}

    def last_time(self) -> int | None:
        markers = [filesystem.join(self._markers, name) for name in self.names()]
        return (
            filesystem.get_modification_time(self._spark, markers[-1])
            if markers
            else None
        )

    @contextmanager
    def begin(self, tag: str) -> Iterator[str]:
        """Yield a unique commit name to write under, and commit it if the block succeeds."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", tag):
            raise SettingError(
                f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        previous_commits = self.names()
        name = f"{len(previous_commits):010d}-{uuid.uuid4().hex[:8]}-{tag}"
        yield name
        if self.names() != previous_commits:
            raise OutputError(
                f"Another writer has committed to {self._markers} meanwhile"
            )
        filesystem.write_file(self._spark, filesystem.join(self._markers, name))


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Rows are upserted by ``key``, or appended if there is none.

    ``by`` is the bucketing column and must be part of the key, if any. Rows are hash-bucketed and
    sorted by it, so a batch reads only the data that could contain its own values.

    Changes to a ``bulky`` table must be evenly partitioned and may mark a row 'inserted' only if
    its key is new. They are written, and the latest inserts are read, without a shuffle.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    by: str | None = None
    bulky: bool = False

    @property
    def stored_columns(self) -> Mapping[str, str]:
        return {**self.columns, "action": "string"} if self.key else self.columns


class BucketFilter(NamedTuple):
    """The buckets and row predicate covering a set of values of a table's ``by`` column."""

    buckets: list[int]
    condition: Column


class _Layer(NamedTuple):
    """Data written to one bucket by one commit. Supersedes earlier layers of a lower level."""

    level: int
    path: str


class Store:
    """Tables committed together, in ``<folder>/<table>/bucket=<n>/layer=<commit>~<level>``.

    A commit writes only the changed rows, as a new layer in each affected bucket. When a bucket
    reaches ``fan_in`` layers at one level, they are compacted into one layer at the next level.
    Read and write amplification both grow logarithmically with the number of commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Table],
        fan_in: int = 8,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.commits = CommitLog(spark, folder)
        self._tables = tables
        self._fan_in = fan_in
        self._bucket_file = filesystem.join(folder, "_buckets")

    def read(
        self,
        name: str,
        near: DataFrame | BucketFilter | None = None,
        where: Column | bool = True,
    ) -> DataFrame:
        """Read a table, optionally pruned to the ``by`` values in ``near``.

        Only matching buckets are opened, and each layer is filtered during its scan, though a few
        false positives may remain. ``where`` is also pushed down to each layer, so for a keyed
        table it may reference only key columns.
        """
        table = self._tables[name]
        if isinstance(near, DataFrame):
            near = self.vicinity(name, near)
        if near is None:
            return self._live(name, wanted=lit(where)).selectExpr(*table.columns)
        return self._live(name, near.buckets, near.condition & where).selectExpr(
            *table.columns
        )

    def vicinity(self, name: str, keys_df: DataFrame) -> BucketFilter | None:
        """Build a bucket filter for ``keys_df``, or return None if the store has no commits.

        This takes several passes over ``keys_df``, but the result can be reused to ``read`` any
        table with the same ``by`` column.
        """
        if not self.commits.names():
            return None
        table = self._tables[name]
        condition = build_key_filter(keys_df, table.by, table.columns[table.by])
        (buckets,) = keys_df.selectExpr(f"collect_set({self._bucket(table)})").first()
        return BucketFilter(buckets, condition)

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the stored rows whose ``by`` value appears in ``keys_df``."""
        return semi_join(self.read(name, near=keys_df), keys_df, self._tables[name].by)

    def read_with_action(self, name: str) -> DataFrame:
        """Read a keyed table with each row's action in the last commit, or 'unchanged' if none."""
        last_commit = max(self.commits.names(), default="")
        action_expr = (
            f"if(startswith(layer, '{last_commit}~'), action, 'unchanged') AS action"
        )
        return self._live(name).selectExpr(*self._tables[name].columns, action_expr)

    def commit(self, tag: str, changes: Mapping[str, DataFrame]) -> None:
        """Atomically apply ``changes``, a mapping from table name to changed rows.

        Rows for a keyed table must include an ``action``; 'deleted' removes the key.
        """
        if not self.commits.names():
            n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            filesystem.write_file(self.spark, self._bucket_file, str(n_buckets))
        with self.commits.begin(tag) as commit:
            run_concurrently(
                self.spark, lambda change: self._write(*change, commit), changes.items()
            )

    def _write(self, name: str, changes_df: DataFrame, commit: str) -> None:
        table = self._tables[name]
        df = changes_df.selectExpr(*build_cast_exprs(table.stored_columns))
        compactions = {
            b: to_compact
            for b, layers in self._layers(name).items()
            if (to_compact := self._due(layers))
        }
        layer_expr = f"'{commit}~0'"
        if compactions:
            existing_df = self._newest(table, list(compactions.values())).selectExpr(
                *table.stored_columns
            )
            if table.key:
                df = materialize(df)
                action_expr = "if(action = 'deleted', action, 'unchanged') AS action"
                existing_df = anti_join(existing_df, df, *table.key).selectExpr(
                    *table.columns, action_expr
                )
            df = df.unionByName(existing_df)
            next_level_cases = (
                f"WHEN {b} THEN '{commit}~{layers[0].level + 1}'"
                for b, layers in compactions.items()
            )
            layer_expr = (
                f"CASE bucket {' '.join(next_level_cases)} ELSE {layer_expr} END"
            )
        df = df.selectExpr(
            "*", f"{self._bucket(table)} AS bucket", f"{layer_expr} AS layer"
        )
        if table.by:
            if (
                compactions
                or not table.bulky
                or self._n_buckets() > _MAX_BUCKETS_PER_TASK
            ):
                df = df.hint("rebalance", "bucket")
            df = df.sortWithinPartitions("bucket", "layer", table.by)
        writer = df.write.options(
            **_SMALL_BLOCK_PARQUET_OPTIONS, **COMPACT_PARQUET_OPTIONS
        )
        writer.parquet(
            filesystem.join(self.folder, name), "append", ["bucket", "layer"]
        )

    def _due(self, layers: list[_Layer]) -> list[_Layer]:
        """Return the most recent layers of a bucket that its next write must compact."""
        level = 0
        while sum(layer.level == level for layer in layers) >= self._fan_in - 1:
            level += 1
        return [layer for layer in layers if layer.level < level]

    def _bucket(self, table: Table) -> str:
        if not table.by:
            return "0"
        return f"pmod(xxhash64(CAST({table.by} AS {table.columns[table.by]})), {self._n_buckets()})"

    def _n_buckets(self) -> int:
        return int(filesystem.read_file(self.spark, self._bucket_file))

    def _layers(
        self, name: str, buckets: list[int] | None = None
    ) -> dict[int, list[_Layer]]:
        """Return each bucket's committed layers that have not been superseded, oldest first."""
        committed = set(self.commits.names())
        layers_by_bucket = {}
        bucket_glob = (
            "*" if buckets is None else "{" + ",".join(map(str, buckets)) + "}"
        )
        pattern = f"{name}/bucket={bucket_glob}/layer=*"
        for path in (
            filesystem.glob(self.spark, self.folder, pattern) if committed else []
        ):
            bucket, commit, level = re.search(
                r"=(\d+)/layer=([^/]+)~(\d+)$", path
            ).groups()
            if commit in committed:
                active_layers = [
                    layer
                    for layer in layers_by_bucket.get(int(bucket), [])
                    if layer.level >= int(level)
                ]
                layers_by_bucket[int(bucket)] = [
                    *active_layers,
                    _Layer(int(level), path),
                ]
        return layers_by_bucket

    def _live(
        self, name: str, buckets: list[int] | None = None, wanted: Column | str = "true"
    ) -> DataFrame:
        table = self._tables[name]
        bucket_layers = list(self._layers(name, buckets).values())
        latest_layer_name = f"{max(self.commits.names(), default='')}~0"
        latest_layers = [
            layers[-1]
            for layers in bucket_layers
            if layers[-1].path.endswith(f"={latest_layer_name}")
        ]
        if (
            table.bulky
            and table.key
            and latest_layers
            and any(layers[1:] for layers in bucket_layers)
        ):
            inserted_df = (
                self._scan(table, latest_layers)
                .filter(wanted)
                .filter("action = 'inserted'")
            )
            df = self._newest(
                table, bucket_layers, wanted, set(latest_layers)
            ).unionByName(inserted_df)
        else:
            df = self._newest(table, bucket_layers, wanted)
        return df.filter("action != 'deleted'") if table.key else df

    def _newest(
        self,
        table: Table,
        bucket_layers: list[list[_Layer]],
        wanted: Column | str = "true",
        skip_inserts_from: Collection[_Layer] = (),
    ) -> DataFrame:
        """Return the latest row for each key. Only the delta layers above the base are sorted.

        Layers in ``skip_inserts_from`` are scanned separately, because Parquet skips row groups
        for a predicate on ``action`` only if it does not also reference the layer.
        """

        def scan_layers(layers: list[_Layer]) -> DataFrame:
            df = self._scan(
                table, [layer for layer in layers if layer not in skip_inserts_from]
            )
            if layers_to_filter := [
                layer for layer in layers if layer in skip_inserts_from
            ]:
                df = df.unionByName(
                    self._scan(table, layers_to_filter).filter("action != 'inserted'")
                )
            return df.filter(wanted)

        df = scan_layers([layers[0] for layers in bucket_layers])
        if delta_layers := [layer for layers in bucket_layers for layer in layers[1:]]:
            delta_df = scan_layers(delta_layers)
            if table.key:
                df = anti_join(df, delta_df, *table.key)
                row_number_expr = (
                    f"row_number() {over(table.key, ['layer DESC'])} AS _age"
                )
                delta_df = (
                    delta_df.selectExpr("*", row_number_expr)
                    .filter("_age = 1")
                    .drop("_age")
                )
            df = df.unionByName(delta_df)
        return df

    def _scan(self, table: Table, layers: list[_Layer]) -> DataFrame:
        schema = to_ddl({**table.stored_columns, "bucket": "int", "layer": "string"})
        if not layers:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", layers[0].path.rsplit("/", 2)[0]
        )
        return reader.parquet(*(filesystem.escape_glob(layer.path) for layer in layers))


class IncrementalTables(ABC, Generic[Load]):
    """Base class for stored tables updated incrementally by a batch or streaming job.

    Rows computed with different ``settings`` must not mix, so these are fixed at the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Table],
        *settings: object,
    ) -> None:
        self.store = Store(spark, folder, tables)
        self._settings = f"{type(self).__name__}({', '.join(map(repr, settings))})"

    def apply(self, batch: Load, tag: str | None = None) -> Mapping[str, DataFrame]:
        """Commit and return the batch's changes, or skip it if ``tag`` was already committed."""
        self._require_same_settings()
        if tag is not None and tag in self.store.commits.tags():
            return {}
        changes = self._changes(batch)
        self.store.commit(tag or "untagged", changes)
        return changes

    @abstractmethod
    def _changes(self, batch: Load) -> Mapping[str, DataFrame]:
        """Compute the rows to commit to each table."""

    def _require_same_settings(self) -> None:
        spark = self.store.spark
        path = filesystem.join(self.store.folder, "_settings")
        if not self.store.commits.names():
            filesystem.write_file(spark, path, self._settings)
        elif (stored_settings := filesystem.read_file(spark, path)) != self._settings:
            raise SettingError(
                f"{self.store.folder} was built as {stored_settings}, not {self._settings}"
            )
