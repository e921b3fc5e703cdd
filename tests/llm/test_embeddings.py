"""Test embedding deduplication and whitening against dense NumPy. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from riskledger.llm import queries
from riskledger.llm.embedding_dedup import group_similar_vectors
from riskledger.llm.jacobi_davidson import leading_eigenpairs, minres
from riskledger.llm.vectors import (
    QuantisedVectors,
    iter_candidate_pairs,
    normalize_rows,
)
from riskledger.llm.whitening import fit_whitening
from riskledger.session import create_small_dataframe
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows, collect_rows

EMBEDDING_DIM = 16
ONES = [1.0] * EMBEDDING_DIM
EDGE_CASE_ROWS = [
    (900, None, 1),
    (901, [0.0] * EMBEDDING_DIM, 1),
    (902, [-0.0] * EMBEDDING_DIM, 1),
    (903, [None, *ONES[1:]], 1),
    (904, [math.nan, *ONES[1:]], 1),
    (905, [-math.inf, *ONES[1:]], 1),
    (906, ONES, None),
    (907, ONES, None),
    (908, ONES, 1),
    (908, ONES, 1),
    (None, ONES, 1),
    (-909, [3.0] * EMBEDDING_DIM, 1),
    (910, ONES, 2),
    (911, [], 1),
    (912, [1.0, 1.0], 1),
]


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return create_small_dataframe(spark, rows, schema).repartition(3)


def is_finite(vector):
    return vector is not None and all(
        c is not None and math.isfinite(c) for c in vector
    )


def make_clustered_embeddings(n_rows):
    """Generate noisy clusters with many pairwise cosine similarities near the threshold."""
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((6, EMBEDDING_DIM))[
        np.minimum(rng.integers(9, size=n_rows), 5)
    ]
    vectors = centroids + 0.4 * rng.standard_normal((n_rows, EMBEDDING_DIM))
    return [
        (1000 + n, vectors[n % (n_rows - 40)].tolist(), n % 2) for n in range(n_rows)
    ]


def reference_groups(rows, threshold=0.93):
    valid = [
        n for n, (_, v, label) in enumerate(rows) if label is not None and is_finite(v)
    ]
    normalized = {
        n: np.divide(rows[n][1], math.hypot(*rows[n][1]))
        for n in valid
        if any(rows[n][1])
    }
    neighbors = {n: [] for n in range(len(rows))}
    for n, vector in normalized.items():
        candidates = (
            m
            for m in normalized
            if (rows[m][2], len(normalized[m])) == (rows[n][2], len(vector))
        )
        neighbors[n] = [
            m for m in candidates if m != n and vector @ normalized[m] >= threshold
        ]
    for n, (vec_id, *_) in enumerate(rows):
        visited, frontier = {n}, {n}
        while frontier := {m for node in frontier for m in neighbors[node]} - visited:
            visited |= frontier
        min_id = min(
            (rows[m][0] for m in visited if rows[m][0] is not None), default=None
        )
        yield vec_id, len(neighbors[n]), min_id, min_id == vec_id


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_quantised_filter_keeps_all_matches_and_prunes_distant_pairs(width):
    rng = np.random.default_rng(width)
    noise = 0.3 * rng.standard_cauchy((600, width)) / width**0.5
    normalized = normalize_rows(pa.array((rng.standard_normal(width) + noise).tolist()))
    quantised = QuantisedVectors.of(normalized)
    cosines = np.triu(normalized @ normalized.T, 1)
    is_candidate = np.zeros(cosines.shape, bool)
    for pairs in iter_candidate_pairs(quantised, quantised, 0.93):
        is_candidate[pairs] = True
    assert is_candidate[cosines >= 0.93].all()
    assert not is_candidate[
        cosines < 0.93 - 2 * np.add.outer(quantised.margins, quantised.margins)
    ].any()


@pytest.mark.parametrize("block_bytes", [5000, 1 << 21])
def test_groups_match_reference_across_block_sizes(spark, many_partitions, block_bytes):
    extreme_rows = [
        (913, [1e300] * EMBEDDING_DIM, 1),
        (914, [1e-300] * EMBEDDING_DIM, 1),
    ]
    rows = [*make_clustered_embeddings(400), *EDGE_CASE_ROWS, *extreme_rows]
    embeddings = add_conflicting_columns(
        table(spark, rows), ["vector", "node", "copies", "kept"]
    )
    assert_same_rows(
        group_similar_vectors(embeddings, block_bytes=block_bytes),
        reference_groups(rows),
    )


def test_borderline_pairs_are_verified_at_full_precision(spark):
    angles = {1: 0.0, 2: math.acos(0.93 + 1e-12), 3: -math.acos(0.93 - 1e-12)}
    rows = [(n, [math.cos(angle), math.sin(angle)], 0) for n, angle in angles.items()]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(group_similar_vectors(table(spark, rows)), expected)


def test_duplicates_query_matches_reference_on_sample_data(spark, small_dir):
    rows = collect_rows(queries.read_corpus_table(spark, small_dir, "embeddings"))
    assert_same_rows(
        queries.embedding_duplicates(spark, small_dir), reference_groups(rows)
    )


def test_minres_minimizes_residual_over_krylov_subspace():
    rng = np.random.default_rng(0)
    matrix, rhs = rng.standard_normal((12, 12)), rng.standard_normal((12, 2))
    matrix += matrix.T
    for actual, b in zip(minres(matrix.__matmul__, rhs, 4).T, rhs.T):
        basis = np.column_stack(
            [np.linalg.matrix_power(matrix, k) @ b for k in range(4)]
        )
        assert actual == pytest.approx(basis @ np.linalg.lstsq(matrix @ basis, b)[0])


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(1, 0.5, 600),
        0.5 ** np.arange(100.0),
        np.array([3.0] * 20 + [1.0] * 80),
        np.array([5, 5 - 1e-9, 2, 2, 2, *np.linspace(1.99, 0, 295)]),
        np.array([1.0, 0.5] + [0.0] * 30),
        np.zeros(5),
    ],
)
def test_eigenpairs_converge_to_double_precision(spectrum):
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(spectrum),) * 2)
    )[0]
    matrix = rotation * spectrum @ rotation.T
    eigvals, eigvecs = leading_eigenpairs(matrix.__matmul__, len(matrix), 4)
    assert eigvals == pytest.approx(spectrum[:4], abs=1e-12)
    assert np.abs(matrix @ eigvecs - eigvecs * eigvals).max() < 1e-13
    assert np.abs(eigvecs.T @ eigvecs - np.eye(4)).max() < 1e-13


def assert_whitened(actual, rows):
    rows = [(vec_id, vector) for vec_id, vector, _ in rows if is_finite(vector)]
    dim = max(len(vector) for _, vector in rows)
    points = np.array(
        [[math.floor(256 * c) for c in v] + [0] * (dim - len(v)) for _, v in rows]
    )
    distinct = np.unique(points, axis=0)
    eigvals, eigvecs = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    eigvecs *= np.sign([max(vector, key=abs) for vector in eigvecs.T])
    whitened = (points - distinct.mean(axis=0)) @ eigvecs[:, :4] / np.sqrt(eigvals[:4])
    deviations = np.square(len(distinct) * points - distinct.sum(axis=0)).sum(axis=1)
    expected = [
        (
            vec_id,
            k + 1,
            len(distinct),
            deviation,
            scores[k],
            eigvals[k] / eigvals.sum(),
            0.0,
            deviation,
        )
        for (vec_id, _), deviation, scores in zip(rows, deviations.tolist(), whitened)
        for k in range(4)
    ]
    assert_same_rows(actual, expected)


def whiten(spark, data_dir, rows):
    embeddings = add_conflicting_columns(
        table(spark, rows), ["point", "whitened", "deviation", "n", "c"]
    )
    embeddings.write.parquet(str(data_dir / "embeddings.parquet"))
    return queries.whitened_embeddings(spark, str(data_dir))


def test_whitening_matches_dense_solver_on_edge_cases(spark, tmp_path):
    rows = [*make_clustered_embeddings(300), *EDGE_CASE_ROWS]
    assert_whitened(whiten(spark, tmp_path, rows), rows)


def test_whitening_matches_dense_solver_on_sample_data(spark, small_dir):
    rows = collect_rows(queries.read_corpus_table(spark, small_dir, "embeddings"))
    assert_whitened(queries.whitened_embeddings(spark, small_dir), rows)


def test_whitening_is_invariant_to_large_offsets(spark):
    points = np.random.default_rng(2).integers(-99, 99, (50, 5)) / 256
    models = [
        fit_whitening(
            table(spark, [(0, vector, 0) for vector in (points + offset).tolist()])
        )
        for offset in (0, 2.0**40)
    ]
    assert models[1].variances == pytest.approx(models[0].variances, rel=1e-12)
    assert models[1].components == pytest.approx(models[0].components, abs=1e-12)


def test_deviations_are_exact_beyond_int64_range(spark, tmp_path):
    bounds = [
        (sign << bits) - step
        for bits in (7, 15, 31)
        for sign in (1, -1)
        for step in (0, 1)
    ]
    points = [(bound, n) for n, bound in enumerate(bounds)]
    rows = [(n, [x / 256 for x in point], 0) for n, point in enumerate(points * 2)]
    sums = [sum(column) for column in zip(*points)]
    exact = [
        sum((len(points) * x - s) ** 2 for x, s in zip(point, sums))
        for point in points * 2
    ]
    assert min(exact) < 1 << 63 < max(exact)
    actual = whiten(spark, tmp_path, rows).filter("component = 1")
    assert_same_rows(
        actual.select("vec_id", "n", "deviation", "wide_deviation"),
        [(n, len(points), d if d < 1 << 63 else None, d) for n, d in enumerate(exact)],
    )


def test_apply_truncates_or_pads_vectors_to_fitted_dimension(spark):
    model = fit_whitening(
        table(spark, [(1, [-1.0, 0.0], 0), (2, [1.0, 0.0], 0)]), 1, grid=1
    )
    rows = [
        (1, [3.0, 4.0, 9.0], 0),
        (2, [2.0], 0),
        (3, [], 0),
        (4, [-1e308, 0.0], 0),
        (5, None, 0),
    ]
    actual = model.apply(
        add_conflicting_columns(table(spark, rows), ["deviation", "whitened"])
    )
    expected = [(1, 100, 3.0), (2, 16, 2.0), (3, 0, 0.0), (4, None, -(2.0**63))]
    assert_same_rows(actual.selectExpr("vec_id", "deviation", "whitened[0]"), expected)


def test_zero_variance_components_are_null(spark, tmp_path):
    actual = whiten(spark, tmp_path, [(1, [0.0, 1.0], 0), (2, [1.0, 1.0], 0)])
    expected = [
        (1, 1, -1.0, 1.0),
        (1, 2, None, 0.0),
        (2, 1, 1.0, 1.0),
        (2, 2, None, 0.0),
    ]
    assert_same_rows(
        actual.select("vec_id", "component", "whitened", "explained"), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [], 0)]])
def test_handles_tables_without_valid_vectors(spark, tmp_path, rows):
    assert whiten(spark, tmp_path, rows).collect() == []
    assert_same_rows(group_similar_vectors(table(spark, rows)), reference_groups(rows))
