"""Tests that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.queries.catalog import get_all_queries, has_sql, build_sql
from tests.awkward_club import EdgeCaseClubGenerator
from tests.brute_force import read_rows
from tests.builders import write_club_tables
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def mixed_tables(spark, small_tables, tmp_path_factory) -> str:
    """Write the small tables with generated edge-case rows appended and return their directory."""
    edge_case_tables = EdgeCaseClubGenerator(seed=1).tables()
    tables = {
        name: read_rows(small_tables, name) + rows
        for name, rows in edge_case_tables.items()
    }
    return write_club_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="module")
def comparisons(request, spark, mixed_tables) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since each query uses only one core."""
    session = spark.newSession()
    # One edge-case purchase timestamp falls in this time zone's DST gap.
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")

    def compare(name: str) -> None:
        result_df = QUERIES[name](session, mixed_tables)
        assert assert_matches_sql(
            result_df, mixed_tables, build_sql(name)
        ), "both sides are empty"

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_club_tables(tmp_path)).collect() == []
