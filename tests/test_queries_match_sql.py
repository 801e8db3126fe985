"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leafmill.cli import QUERIES
from leafmill.plans import (
    conversion_sql,
    documents_sql,
    search_sql,
    service_desk_sql,
    words_sql,
)
from tests.building import disable_broadcast
from tests.comparing import assert_same_rows, run_sql
from tests.odd_rows import EDGE_CASE_ROWS, write_datasets

SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        words_sql,
        documents_sql,
        conversion_sql,
        search_sql,
        service_desk_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in QUERIES
}


@pytest.fixture(
    scope="module", params=["sample datasets", "odd rows, planned as if large"]
)
def run(request, spark, data_root, tmp_path_factory):
    """Run the selected queries concurrently and yield the data directory and their futures."""
    tests = (item for item in request.session.items if item.path == request.path)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "sample datasets":
            data_dir = str(data_root / "sf0.01")
        else:
            data_dir = write_datasets(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)
            disable_broadcast(patch)

        def run_query(name: str):
            return QUERIES[name](spark, data_dir).toArrow()

        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(run, name):
    data_dir, futures = run
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
