"""Predefined corpus queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, applies one operator to a whole table and returns a per-row
summary of the result. Queries that write files use a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskledger.functions.sql import array_of, literal, is_in
from riskledger.llm import alignment, quality, secret_scan
from riskledger.llm.decontamination import find_leaks
from riskledger.llm.embedding_dedup import group_similar_vectors
from riskledger.llm.minhash import Similarity
from riskledger.llm.mixing import Recipe, plan_mixture
from riskledger.llm.near_duplicates import group_near_duplicates
from riskledger.llm.sharding import assign_shards
from riskledger.llm.suffix_dedup import remove_duplicate_substrings
from riskledger.llm.tasks import SMALL_BATCH_CONF, TEXT, release, stored
from riskledger.llm.token_counts import count_prefix_tokens, longest_prefix_within
from riskledger.llm.token_files import ORDER_BY_ID, read_token_files, write_token_files
from riskledger.llm.vectors import VEC_ID
from riskledger.llm.vocabularies import TokenizerPair
from riskledger.llm.warc import read_warc, write_warc
from riskledger.llm.whitening import fit_whitening
from riskledger.session import create_scratch_dir
from riskledger.sources import filesystem
from riskledger.sources.tables import table_path

N_SHARDS = 16
TOKEN_LIMIT = 512
SOURCE_MIX = Recipe(weights=(5, 2, 1))


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def round_trip_token_files(
    docs: DataFrame, output_dir: str | None = None, order: Sequence[str] = ORDER_BY_ID
) -> DataFrame:
    """Write token files, read them back and return each row's offset, token count and checksum.

    ``output_dir`` defaults to a new scratch directory.
    """
    output_dir = output_dir or create_scratch_dir(docs.sparkSession)
    write_token_files(docs, output_dir, order=order)
    return read_token_files(docs.sparkSession, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full match spans of passwords, access keys and tokens in each document."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_secrets = f"filter(secrets, s -> {is_in('s.kind', kinds)})"
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    rank = (
        f"array_position({array_of(rule.kind for rule in secret_scan.RULES)}, s.kind)"
    )
    match_span = (
        f"struct(s.match_start AS start, {rank} AS rank, s.end AS end, s.kind AS kind)"
    )
    secrets_df = secret_scan.find_secrets(docs).selectExpr(
        "doc_id", f"sort_array(transform(secrets, s -> {match_span})) AS secrets"
    )
    return secrets_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_secrets)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and ``kept`` flag."""
    base_rule_names = array_of(rule.name for rule in quality.BASE_RULES)
    return (
        quality.evaluate_quality(read_corpus_table(spark, data_dir))
        .select("doc_id", "quality.*")
        .selectExpr(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            f"arrays_overlap(failed, {base_rule_names}) AS base_failed",
            "kept",
            "array_join(failed, ',') AS failed_rules",
        )
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids, and read them back."""
    return round_trip_token_files(read_corpus_table(spark, data_dir))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle balanced by row count."""
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", f"octet_length({TEXT}) + 1L AS size", f"crc32({TEXT}) AS text_crc32"
    )
    return assign_shards(docs, N_SHARDS, keys=docs.columns).selectExpr(
        *docs.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum distance."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(transform(leaks, leak -> string(leak.item_id)), ',') AS items",
        "array_min(leaks.distance) AS min_distance",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    archive_dir = filesystem.join(create_scratch_dir(spark), "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles and flag the one to keep per group."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), Similarity(shingle_words=2)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the longest prefix length within the token limit."""
    return count_prefix_tokens(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        f"{longest_prefix_within(TOKEN_LIMIT)} AS chars_within_limit",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, cycling source weights through 5, 2, 1."""
    return plan_mixture(read_corpus_table(spark, data_dir), SOURCE_MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token alignment and link frequency metrics for two tokenizers."""
    docs = read_corpus_table(spark, data_dir)
    aligned_df = alignment.align_distinct_texts(docs, TokenizerPair.read()).selectExpr(
        "* EXCEPT (groups)", "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
    aligned_df = stored(aligned_df, SMALL_BATCH_CONF)
    metrics_df = alignment.compute_alignment_metrics(
        docs, aligned_df, alignment.count_links(aligned_df)
    )
    release(aligned_df)
    return metrics_df.selectExpr(
        *(
            "doc_id",
            "n_a",
            "n_b",
            "n_links AS n_groups",
            "n_links",
            "n_best",
            "count_sum",
        ),
        "groups_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group similar vectors within each label, and flag the one to keep per group."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's whitened values on the top four components, with fit diagnostics.

    ``wide_deviation`` is the squared distance from the mean scaled by n^2, with up to 38 digits.
    ``deviation`` is the same value cast to a long, or null on overflow.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        VEC_ID, "embedding"
    )
    model = fit_whitening(embeddings)
    return (
        model.apply(embeddings)
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, value)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{model.n}L AS n",
            f"bigint(if(deviation < {1 << 63}BD, deviation, NULL)) AS deviation",
            "value AS whitened",
            f"double(get({array_of(model.explained)}, place)) AS explained",
            f"{literal(model.identity_error)} AS identity_error",
            "deviation AS wide_deviation",
        )
    )
