"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.llm.decontamination import drop_contaminated
from riskledger.llm.mixing import mixed_documents
from riskledger.llm.near_duplicates import drop_near_duplicates
from riskledger.llm.positions import row_order
from riskledger.llm.quality import filter_by_quality
from riskledger.llm.queries import SOURCE_MIX, read_corpus_table, round_trip_token_files
from riskledger.llm.tasks import release, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts always fail.

    Each row is evaluated independently on its full text, so null ids and duplicate rows do not
    affect the result. Extra columns are preserved regardless of name.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (5-word shingle similarity >= 80%).

    Texts are compared in full. One row is kept among ties or duplicates, and a null id is kept only
    if its group has no other id. Rows without words are always kept. Extra columns are preserved
    regardless of name.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item from ``sf_dir``.

    Each row's full text is searched independently, so null ids and duplicate rows do not affect
    the result. Null and empty texts are kept. Extra columns are preserved regardless of name.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to reach each source's target share, and interleave them.

    Null is treated as a separate source, texts without words are dropped, and a long text is
    ordered by the position of its first word. Duplicate rows count separately. Extra columns are
    preserved regardless of name.
    """
    return mixed_documents(docs, SOURCE_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows as token ids in input order, then read back and return their positions.

    Every row is written in full, including duplicates and null ids. A null or empty text produces
    only the end token id. Extra columns are ignored regardless of name.
    """
    indexed_docs = docs.select("doc_id", "text", row_order(docs).alias("place"))
    return round_trip_token_files(indexed_docs, output, order=["place"])


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results as Parquet.

    Each intermediate result is deleted once the next stage has consumed it. Token files are written
    to the new directory ``output``. If it is omitted, they last only until the session ends.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in transform_stages:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        release(previous_docs)
    result_df = write_stage(spark, docs, sf_dir, output)
    release(docs)
    return result_df
