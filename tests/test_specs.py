"""Test that named queries with a SQL spec match DuckDB's results."""

import pytest

from spendlake.cli import discover_queries
from spendlake.specs import has_spec, spec_sql
from tests.support import assert_matches_sql, assert_rows, make_df

QUERIES_WITH_SPECS = {
    name: query for name, query in discover_queries().items() if has_spec(name)
}
END_TO_END_QUERIES = [
    name
    for name, query in QUERIES_WITH_SPECS.items()
    if query.__module__.split(".")[1] in ("plans", "streaming")
]
FIXED_ROW_COUNT_QUERIES = [
    "profile_columns",
    "profile_sources",
    "check_dependencies",
    "discover_keys",
    "profile_cardinality",
]


@pytest.mark.parametrize("name", [*FIXED_ROW_COUNT_QUERIES, "load_row_accounting"])
def test_fixed_row_count_report_matches_spec_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SPECS[name](spark, empty_dir), empty_dir, spec_sql(name)
    )


@pytest.mark.parametrize(
    "expected",
    [[(1, "a")], [(1, "a")] * 3, [(1, "a"), (1, None)], [(1, "a"), (2, "a")]],
)
def test_assert_rows_detects_missing_extra_and_changed_rows(spark, expected):
    with pytest.raises(AssertionError):
        assert_rows(make_df(spark, "n int, s string", [(1, "a"), (1, "a")]), expected)
