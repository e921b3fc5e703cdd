"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskledger.errors import RiskLedgerError
from riskledger.llm.alignment import (
    align_distinct_texts,
    count_links,
    compute_alignment_metrics,
)
from riskledger.llm.decontamination import LeakSearch, drop_contaminated
from riskledger.llm.embedding_dedup import DEFAULT_COSINE, group_similar_vectors
from riskledger.llm.minhash import Similarity
from riskledger.llm.mixing import Recipe, mixed_blocks, mixed_documents
from riskledger.llm.near_duplicates import drop_near_duplicates
from riskledger.llm.quality import filter_by_quality
from riskledger.llm.secret_scan import find_secrets
from riskledger.llm.sharding import write_shards
from riskledger.llm.suffix_dedup import remove_duplicate_substrings
from riskledger.llm.tasks import SMALL_BATCH_CONF, stored
from riskledger.llm.token_counts import count_prefix_tokens
from riskledger.llm.token_files import write_token_files
from riskledger.llm.vocabularies import TokenizerPair
from riskledger.llm.warc import read_warc, write_warc
from riskledger.llm.whitening import fit_whitening
from riskledger.session import build_session
from riskledger.sources import filesystem
from riskledger.sources.tables import write_table

_OPTIONS = {
    "--shingle-words": {"type": int, "default": Similarity.shingle_words},
    "--percent": {
        "type": int,
        "default": Similarity.percent,
        "help": "least similarity",
    },
    "--min-bytes": {"type": int, "default": 50, "help": "shortest passage to remove"},
    "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "--edit-share": {"type": float, "default": LeakSearch.edit_share},
    "--min-words": {
        "type": int,
        "default": LeakSearch.min_words,
        "help": "shortest item to find",
    },
    "--weights": {
        "required": True,
        "type": json.loads,
        "help": 'as {"books": 5, "news": 1}',
    },
    "--blocks": {
        "action": "store_true",
        "help": "write blocks of words instead of documents",
    },
    "--shards": {"required": True, "type": int},
    "--seed": {"type": int, "default": 0},
    "--tokenizer": {"help": "byte-level BPE file; by default the one in TOKENIZER_DIR"},
    "--pieces": {"help": "SentencePiece model; by default the one in TOKENIZER_DIR"},
    "--cosine": {"type": float, "default": DEFAULT_COSINE, "help": "least similarity"},
    "--components": {"type": int, "default": 4},
}


def quality(docs: DataFrame, args: Namespace) -> None:
    """Keep the documents that pass the quality rules."""
    write_table(filter_by_quality(docs), args.output)


def near_dedup(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    config = Similarity(args.shingle_words, args.percent)
    write_table(drop_near_duplicates(docs, config), args.output)


def suffix_dedup(docs: DataFrame, args: Namespace) -> None:
    """Remove substrings that already appear in an earlier document."""
    write_table(remove_duplicate_substrings(docs, args.min_bytes), args.output)


def decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    config = LeakSearch(args.edit_share, min_words=args.min_words)
    write_table(drop_contaminated(docs, benchmark, config), args.output)


def secrets(docs: DataFrame, args: Namespace) -> None:
    """List the document, kind, start and end of every secret."""
    write_table(find_secrets(docs).selectExpr("doc_id", "inline(secrets)"), args.output)


def mix(docs: DataFrame, args: Namespace) -> None:
    """Mix the sources according to the given weights."""
    mix_fn = mixed_blocks if args.blocks else mixed_documents
    write_table(mix_fn(docs, Recipe(args.weights, seed=args.seed)), args.output)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle the documents into shards of equal row counts."""
    write_shards(docs, args.output, args.shards, args.seed)


def count_tokens(docs: DataFrame, args: Namespace) -> None:
    """Store the token count of every prefix of every document."""
    write_table(count_prefix_tokens(docs, args.tokenizer), args.output)


def tokenize(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as compressed token ids."""
    write_token_files(docs, args.output, args.tokenizer)


def archive(pages: DataFrame, args: Namespace) -> None:
    """Write pages to WARC archives."""
    write_warc(pages, args.output)


def unarchive(captures: DataFrame, args: Namespace) -> None:
    """Convert the input WARC archives to a table of response and revisit records."""
    write_table(captures, args.output)


def align(docs: DataFrame, args: Namespace) -> None:
    """Align two tokenizers, writing token id pairs to 'pairs' and metrics to 'documents'."""
    tokenizers = TokenizerPair.read(args.tokenizer, args.pieces)
    aligned = stored(align_distinct_texts(docs, tokenizers), SMALL_BATCH_CONF)
    pairs = write_table(count_links(aligned), filesystem.join(args.output, "pairs"))
    write_table(
        compute_alignment_metrics(docs, aligned, pairs),
        filesystem.join(args.output, "documents"),
    )


def vector_dedup(embeddings: DataFrame, args: Namespace) -> None:
    """Group near-duplicate embeddings within each label."""
    write_table(group_similar_vectors(embeddings, args.cosine), args.output)


def whiten(embeddings: DataFrame, args: Namespace) -> None:
    """Add each embedding's whitened projection onto the leading principal components."""
    write_table(
        fit_whitening(embeddings, args.components).apply(embeddings), args.output
    )


_COMMANDS = {
    quality: (),
    near_dedup: ("--shingle-words", "--percent"),
    suffix_dedup: ("--min-bytes",),
    decontaminate: ("--benchmark", "--edit-share", "--min-words"),
    secrets: (),
    mix: ("--weights", "--blocks", "--seed"),
    shard: ("--shards", "--seed"),
    count_tokens: ("--tokenizer",),
    tokenize: ("--tokenizer",),
    archive: (),
    unarchive: (),
    align: ("--tokenizer", "--pieces"),
    vector_dedup: ("--cosine",),
    whiten: ("--components",),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        is_warc_input = args.command is unarchive
        df = (
            read_warc(spark, args.input)
            if is_warc_input
            else spark.read.parquet(args.input)
        )
        args.command(df, args)
    except RiskLedgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        subparser.add_argument("input")
        subparser.add_argument("output")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
