"""Check that every query with a reference SQL version matches its columns, types and rows."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from riskledger.queries import catalogue
from tests.support import assert_matches_sql


def _collect_query_sql_cases() -> list:
    cases = []
    for name, query in catalogue().items():
        sql_module = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            sql = getattr(importlib.import_module(sql_module), name.upper(), None)
            cases += [pytest.param(query, sql, id=name)] if sql else []
    return cases


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), _collect_query_sql_cases()
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), small_dir, sql)


@parametrize_queries
@pytest.mark.usefixtures("many_partitions")
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
