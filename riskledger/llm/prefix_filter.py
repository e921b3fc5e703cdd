"""Exact prefix filtering that prunes most candidate pairs before full shingle sets are shuffled.

Shingles are globally ordered by frequency, rarest first. Two sets can only overlap from their first
common shingle onward, so that shingle must occur early in both for the pair to reach the threshold
(Xiao, Wang, Lin and Yu, 2008). Pages that only share a template have just their unique content in
the prefix, so they are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.functions.sql import exprs
from riskledger.llm.tasks import release, stored
from riskledger.operators.joins import lookup

_SPANS_COMPONENTS = "min(component) != max(component) AS is_mixed"


def prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Index each ``node`` by the prefix shingles that could link it to another ``component``.

    ``reach`` is the ``size`` of the largest set the node could match if this is their first common
    shingle. ``n_listed`` is the length of the posting list for the ``shingle``.
    """
    node_shingles = sets.selectExpr("node", "explode(shingles) AS shingle").hint(
        "merge"
    )
    shared_shingles = node_shingles.groupBy("shingle").count().filter("count > 1")
    n_remaining = "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle)"
    prefixes = stored(
        lookup(node_shingles, shared_shingles, "shingle")
        .filter("coalesce(count, 1) > 1")
        .selectExpr("node", "shingle", f"{n_remaining} AS n_left")
        .join(sets.selectExpr("node", "component", "size(shingles) AS size"), "node")
        .filter(f"100L * n_left >= {percent}L * size")
        .selectExpr(
            "* EXCEPT (n_left)",
            f"{100 + percent}L * n_left DIV {percent} - size AS reach",
        )
    )
    size_bounds = prefixes.groupBy("shingle").agg(
        *exprs("min(size) AS least_size", "max(reach) AS most_reach", _SPANS_COMPONENTS)
    )
    candidates = lookup(prefixes, size_bounds.filter("is_mixed"), "shingle")
    candidates = candidates.filter(
        "(reach >= least_size AND size <= most_reach) IS TRUE"
    )
    candidates = candidates.select(prefixes.columns)
    posting_stats = candidates.groupBy("shingle").agg(
        *exprs("count(*) AS n_listed", _SPANS_COMPONENTS)
    )
    postings = stored(
        lookup(candidates, posting_stats, "shingle")
        .filter("is_mixed IS TRUE")
        .drop("is_mixed")
    )
    release(prefixes)
    return postings


def find_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Self-join the postings on shingle to pair each ``node`` with smaller ``parent`` candidates."""
    other_postings = postings.selectExpr(
        "shingle", "struct(node, component, size, reach) AS other"
    )
    return (
        postings.join(other_postings, "shingle")
        .filter("node > other.node AND component != other.component")
        .filter("size <= other.reach AND other.size <= reach")
        .selectExpr("node", "other.node AS parent")
        .distinct()
    )
