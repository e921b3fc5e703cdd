from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import xxhash

from riskledger.llm import queries
from riskledger.llm.positions import permute_index
from riskledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, spark_settings

ROWS = [*((n, f"text {n % 50}") for n in range(300)), *make_edge_case_documents()]


def spark_hash(*typed_values):
    """Compute Spark's xxhash64 over (struct format, value) pairs; each hash seeds the next."""
    seed = 42
    for fmt, value in typed_values:
        seed = (
            seed
            if value is None
            else xxhash.xxh64_intdigest(struct.pack(fmt, value), seed)
        )
    return seed - (seed >> 63 << 64)


def feistel_permute(index, count):
    radix = math.isqrt(count - 1) + 1
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, 7):
            left, right = (
                right,
                (left + spark_hash(("<q", 0), ("<i", round_number), ("<q", right)))
                % radix,
            )
        if (index := left * radix + right) < count:
            return index


def test_query_matches_reference_feistel_permutation(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    digests = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    hash_inputs = {
        row: [p for v in row for p in [("<q", v), ("<i", v is None)]] for row in digests
    }
    digests.sort(key=lambda row: spark_hash(*hash_inputs[row]))
    assignments = (
        divmod(feistel_permute(index, len(ROWS)), 16) for index in range(len(ROWS))
    )
    expected = [
        (*row, "rows", shard, slot, None)
        for row, (slot, shard) in zip(digests, assignments)
    ]
    assert_same_rows(queries.shuffled_shards(spark, str(tmp_path)), expected)


def test_permute_index_is_bijective_for_each_size(spark):
    indices = spark.range(1, 131).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    permutations = defaultdict(list)
    for n, permuted_index in indices.selectExpr(
        "n", permute_index("i", "n", "7")
    ).collect():
        permutations[n].append(permuted_index)
    assert all(sorted(permutations[n]) == list(range(n)) for n in range(1, 131))
    assert abs(np.corrcoef(permutations[130], range(130))[0, 1]) < 0.3


def test_shards_are_balanced_and_slots_are_contiguous(spark, many_partitions, capsys):
    docs = add_conflicting_columns(
        documents(spark, ROWS), ["shard", "row", "start", "position"]
    )
    result = assign_shards(docs, 16)
    assert_same_rows(
        result.select("doc_id", "text", "start"), [(*row, "extra") for row in ROWS]
    )
    assert_same_rows(
        result.select("slot", "shard"), [divmod(n, 16) for n in range(len(ROWS))]
    )
    assert not uses_python_workers(result, capsys)


def test_assignment_depends_on_seed_not_row_order_or_partitioning(spark):
    baseline = assign_shards(documents(spark, ROWS), 5).toArrow()
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_same_rows(assign_shards(documents(spark, ROWS[::-1], 7), 5), baseline)
    reseeded = assign_shards(documents(spark, ROWS), 5, seed=1)
    assert reseeded.intersectAll(spark.createDataFrame(baseline)).count() < 10


def test_written_shards_are_in_slot_order(spark, many_partitions, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path / "out"), 2)
    files = sorted((tmp_path / "out" / "shard=0").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(ROWS) // 2))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
