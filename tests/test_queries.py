"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobtide.catalog import QUERIES
from jobtide.statements import get_sql_for_query
from tests.rows import to_multiset, connect_duckdb


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures keyed by selected query name. Queries mostly wait on data this small, so they run concurrently."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.columns, df.collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_sql_for_query(query)]
)
def test_query_matches_reference_sql(name, data_dir, empty_dir, results):
    expected = connect_duckdb(data_dir).execute(get_sql_for_query(QUERIES[name]))
    columns, rows = results[name].result()

    assert columns == [column[0] for column in expected.description]
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    assert rows or data_dir == empty_dir
