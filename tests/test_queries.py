"""Compare each catalog query with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_results_equal, run_sql
from tillflow.plans import catalog

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if catalog.get_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
ONE_ROW_PER_DATASET = {"retire_superseded_files"}


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, because one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(
        request.getfixturevalue(tables), catalog.get_reference_sql(QUERIES[name])
    )
    assert expected.num_rows or tables == "empty_dir", "an empty result proves nothing"
    assert_results_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_iff_input_is_nonempty(results, name, tables):
    expect_rows = tables != "empty_dir" or name in ONE_ROW_PER_DATASET
    assert bool(results[name, tables].result().num_rows) == expect_rows
