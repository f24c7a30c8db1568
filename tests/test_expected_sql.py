"""Check every query that has a SQL equivalent against its DuckDB reference result."""

import re

import pytest

from indexledger.expected_sql import expected_statements
from indexledger.registry import discover_queries
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql

QUERIES = discover_queries()
STATEMENTS = expected_statements()
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name, capsys):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    result_df.explain()
    assert not UNSCALABLE_OPERATORS.findall(capsys.readouterr().out)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    rows = QUERIES[name](spark, write_tables(tmp_path)).collect()
    assert len(rows) == (1 if name == "aggregate_global" else 0)
