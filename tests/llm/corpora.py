"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskledger.session import create_small_dataframe

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er in on ré ße".split()
_STOP_WORDS = "the of and to in".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with real stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"new{seed}x{pos}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [new_word, words[pos]]])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[Document]:
    """Return rows with nulls, empty, very long and multibyte text, and duplicate IDs and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, None),
        (None, generate_text(903, 70)),
        (None, generate_text(903, 70)),
        (904, generate_text(904, 80)),
        (904, generate_text(904, 80)),
        (904, generate_text(905, 60)),
        (-906, "one"),
        (907, "naïve 東京 🙂 a b \0 c\r\nİ ẞ" * 9),
        (908, generate_text(908, 40_000)),
        (909, "x" * 5000),
        (2**62, generate_text(903, 70)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], n_partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def add_conflicting_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add columns to test for name collisions with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in names), "map(1, 2) AS `a.b`"
    )


def uses_python_workers(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(re.search("Python|Pandas|InArrow", capsys.readouterr().out))
