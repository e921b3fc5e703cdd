"""PCA whitening of embeddings, without materialising the covariance matrix.

The eigensolver only needs products of the covariance with a few vectors. Each product takes one
pass over the stored points, centring them before multiplying. Only a few vectors are collected, so
driver memory grows with neither the row count nor the square of the embedding dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskledger.errors import SettingError
from riskledger.functions.sql import exprs
from riskledger.llm.arrays import RaggedArray
from riskledger.llm.jacobi_davidson import leading_eigenpairs, precision
from riskledger.llm.tasks import (
    Batches,
    make_batch,
    iter_rows,
    map_batches,
    release,
    stored,
)
from riskledger.llm.vectors import IS_FINITE
from riskledger.session import distribute_library

_BLOCK_ENTRIES = 1 << 16
_EXACT_INTEGER_TYPE = pa.decimal128(38, 0)
# The smallest and largest float64 values that fit in an int64.
_GRID_BOUNDS = (-(2.0**63), np.nextafter(2.0**63, 0))


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on ``n`` distinct points with exact per-dimension ``sums``.

    A point is a quantised vector: each element is multiplied by ``grid`` and floored. The columns
    of ``components`` are the unit eigenvectors of the points' covariance, and ``variances`` holds
    their eigenvalues. ``identity_error`` is the maximum absolute difference between the whitened
    points' covariance and the identity matrix.
    """

    grid: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Filter to rows with a finite ``embedding`` and add ``whitened`` and ``deviation``.

        ``deviation`` is exactly n squared times the point's squared distance from the mean, or null
        if that exceeds 38 digits. Vectors are zero-padded or truncated to the fitted dimension.
        Zero-variance components cannot be scaled and produce nulls. Rows are transformed
        independently, so ids may be null or duplicated. Existing ``whitened`` and ``deviation``
        columns are overwritten; all others pass through.
        """
        distribute_library(embeddings.sparkSession)

        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            blocks = _quantize_vectors(vectors, self.grid, len(self.sums))
            return pa.concat_arrays([self._measures(points) for points in blocks])

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
        ddl = "struct<whitened: array<double>, deviation: decimal(38, 0)>"
        whiten_udf = arrow_udf(whiten_vectors, ddl).asNondeterministic()
        return (
            embeddings.where(IS_FINITE)
            .withColumn("whitened", whiten_udf("embedding"))
            .withColumns(
                {name: col("whitened")[name] for name in ("whitened", "deviation")}
            )
        )

    def _measures(self, points: np.ndarray) -> pa.StructArray:
        projected = _make_centring_fn(self.n, self.sums)(points) @ self.components
        scaled = projected / np.sqrt(
            np.where(self.variances > 0, self.variances, np.nan)
        )
        offsets = np.arange(len(points) + 1) * len(self.variances)
        whitened = RaggedArray(
            pa.array(scaled.ravel(), from_pandas=True), offsets
        ).to_lists()
        return make_batch(
            whitened=whitened, deviation=self._deviations(points)
        ).to_struct_array()

    def _deviations(self, points: np.ndarray) -> pa.Array:
        """Compute |n x - S|^2 as n^2 x.x - 2 n x.S + S.S, as x.x and x.S usually fit in int64."""
        max_abs = max(int(points.max(initial=1)), -int(points.min(initial=0)))
        fits_int64 = (
            len(self.sums) * max_abs * max([max_abs, *map(abs, self.sums)]) < 1 << 63
        )
        x, sums = (
            np.array(values, np.int64 if fits_int64 else object)
            for values in (points, self.sums)
        )
        squared_norms, dot_products = (
            (x * other).sum(axis=1).astype(object) for other in (x, sums)
        )
        deviations = (
            self.n**2 * squared_norms
            - 2 * self.n * dot_products
            + sum(s * s for s in self.sums)
        )
        return pa.array(
            np.where(
                deviations < 10**_EXACT_INTEGER_TYPE.precision, deviations, None
            ).tolist(),
            _EXACT_INTEGER_TYPE,
        )


def fit_whitening(
    embeddings: DataFrame, n_components: int = 4, grid: int = 256
) -> WhiteningModel:
    """Fit the leading principal components of the quantised, deduplicated ``embedding`` vectors.

    Null vectors and vectors with null or non-finite elements are dropped, and duplicates add no
    weight. Shorter vectors, including empty ones, are zero-padded to the maximum length. The number
    of components is capped at the dimension, and is zero for empty input. Repeated eigenvalues get
    arbitrary orthonormal vectors from their eigenspace. Each component's largest-magnitude element
    is positive. Other columns are ignored.
    """
    if min(n_components, grid) < 1:
        raise SettingError("n_components and grid must be at least 1")
    vectors = embeddings.select("embedding").where(IS_FINITE)
    width, n_rows = vectors.selectExpr("max(size(embedding))", "count(*)").first()
    if not width:
        return WhiteningModel(grid, min(n_rows, 1), (), np.zeros((0, 0)), np.zeros(0))
    points = map_batches(vectors, partial(_encode_points, grid, width), "point binary")
    packed = _PackedPoints(points.distinct(), width)
    n_eigenpairs = min(n_components, width)
    variances, components = leading_eigenpairs(
        packed.covariance_times, width, n_eigenpairs
    )
    variances[variances <= precision(width) * variances[0]] = 0
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), range(n_eigenpairs)]
    )
    scaled = components[:, variances > 0] / np.sqrt(variances[variances > 0])
    total_variance, *covariance = packed.mean_of(
        partial(_compute_second_moments, scaled)
    )
    release(packed.blocks)
    error = np.abs(covariance - np.eye(scaled.shape[1]).ravel()).max(initial=0)
    return WhiteningModel(
        grid, packed.n, packed.sums, components, variances, total_variance, float(error)
    )


class _PackedPoints:
    """Points persisted in blocks for repeated scans, using the smallest integer dtype that fits."""

    def __init__(self, points: DataFrame, width: int) -> None:
        ddl = "n long, sums array<decimal(38, 0)>, kind string, entries binary"
        self.blocks = stored(map_batches(points, partial(_pack_points, width), ddl))
        totals = self.blocks.selectExpr("n", "posexplode(sums)").groupBy("pos")
        totals = sorted(
            totals.agg(*exprs("sum(n) AS n", "sum(col) AS total")).collect()
        )
        self.n = totals[0].n
        self.sums = tuple(int(row.total) for row in totals)

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        return self.mean_of(lambda centred: centred.T @ (centred @ vectors)).reshape(
            vectors.shape
        )

    def mean_of(self, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``term`` over all blocks of centred points, flatten the result and divide by n."""
        sum_partition = partial(
            _sum_in_partition, _make_centring_fn(self.n, self.sums), term
        )
        partial_sums = map_batches(
            self.blocks.drop("sums"), sum_partition, "cell int, value double"
        )
        totals = (
            partial_sums.groupBy("cell").agg(*exprs("sum(value) AS value")).toArrow()
        )
        return np.asarray(totals.sort_by("cell")["value"]) / self.n


def _quantize_vectors(
    vectors: pa.ListArray, grid: int, width: int
) -> Iterator[np.ndarray]:
    """Yield blocks of vectors quantised to the grid, clipping values to the int64 range."""
    for start in range(0, len(vectors), block_size := _rows_per_block(width)):
        block = vectors.slice(start, block_size)
        sizes = np.asarray(block.value_lengths())
        padded = np.zeros((len(block), width))
        truncated = pc.list_slice(block, 0, width) if sizes.max() > width else block
        padded[np.arange(width) < sizes[:, None]] = np.asarray(truncated.flatten())
        with np.errstate(over="ignore"):
            padded *= grid
        yield np.floor(padded).clip(*_GRID_BOUNDS).astype(np.int64)


def _rows_per_block(width: int) -> int:
    return max(1, _BLOCK_ENTRIES // max(1, width))


def _encode_points(grid: int, width: int, batches: Batches) -> Batches:
    """Encode each point in the smallest integer dtype that fits, so equal points encode equally."""
    for batch in batches:
        for points in _quantize_vectors(batch["embedding"], grid, width):
            magnitudes = np.maximum(points.max(axis=1), ~points.min(axis=1))
            item_sizes = 1 << np.searchsorted(
                [1 << 7, 1 << 15, 1 << 31], magnitudes, "right"
            )
            for size in np.unique(item_sizes):
                downcast = points[item_sizes == size].astype(f"<i{size}")
                offsets = np.arange(len(downcast) + 1) * width
                yield make_batch(
                    point=RaggedArray(downcast.ravel(), offsets).to_binary()
                )


def _make_centring_fn(
    n: int, sums: tuple[int, ...]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that subtracts the mean from points.

    The integer part is subtracted first, so a large mean does not lose fractional precision.
    """
    quotients, remainders = (
        np.array([divmod(total, n) for total in sums], np.float64).reshape(-1, 2).T
    )
    return lambda points: points - quotients - remainders / n


def _compute_second_moments(scaled: np.ndarray, centred: np.ndarray) -> np.ndarray:
    """Return the total sum of squares, followed by the whitened values' flattened Gram matrix."""
    whitened = centred @ scaled
    return np.append(np.square(centred).sum(), whitened.T @ whitened)


def _pack_points(width: int, batches: Batches) -> Batches:
    for batch in batches:
        item_sizes = np.asarray(pc.binary_length(batch["point"])) // width
        for size in np.unique(item_sizes):
            raw_bytes = RaggedArray.of_bytes(
                batch["point"].filter(item_sizes == size)
            ).values
            points = raw_bytes.view(f"<i{size}").reshape(-1, width)
            block_size = _rows_per_block(width)
            yield from map(
                _block, np.split(points, range(block_size, len(points), block_size))
            )


def _block(points: np.ndarray) -> pa.RecordBatch:
    # Sum the high and low 32 bits separately to avoid overflow.
    halves = np.divmod(points.astype(np.int64), 1 << 32)
    high, low = (half.sum(axis=0).astype(object) for half in halves)
    return make_batch(
        n=pa.array([len(points)]),
        sums=pa.array([((high << 32) + low).tolist()], pa.list_(_EXACT_INTEGER_TYPE)),
        kind=pa.array([points.dtype.str]),
        entries=pa.array([points.tobytes()]),
    )


def _sum_in_partition(centre: Callable, term: Callable, batches: Batches) -> Batches:
    total = sum(
        term(
            centre(
                np.frombuffer(block["entries"], block["kind"]).reshape(block["n"], -1)
            )
        )
        for block in iter_rows(batches)
    )
    total = np.ravel(total).astype(np.float64)
    yield make_batch(
        cell=pa.array(np.arange(len(total), dtype=np.int32)), value=pa.array(total)
    )
