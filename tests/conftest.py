from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import shops
from tests.support import (
    Answer,
    Question,
    get_sample_data_dir,
    start_session,
    write_shop,
)

_MAX_CONCURRENT_QUERIES = 6
_MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class _DataDirs(dict):
    """Maps dataset names to directories, resolving the sample datasets lazily."""

    def __missing__(self, dataset: str) -> str:
        return get_sample_data_dir(
            {"sample": "sf0.001", "larger_sample": "sf0.01"}[dataset]
        )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the input directory of each shop dataset that a ``Question`` can reference."""
    root = tmp_path_factory.mktemp("shops")
    return _DataDirs(
        odd=write_shop(root / "odd", **shops.make_edge_case_shop()),
        one_sale=write_shop(root / "one_sale", **shops.make_one_sale_shop()),
        undated=write_shop(root / "undated", **shops.make_undated_shop()),
        empty=write_shop(root / "empty"),
    )


@pytest.fixture(scope="session")
def worked_example_csv(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked_example") / "sales.csv"
    path.write_text(shops.WORKED_EXAMPLE, encoding="latin-1")
    return str(path)


@pytest.fixture(scope="module")
def pending_answers(request, spark, data_dirs) -> Iterator[dict[Question, Future]]:
    """Run a module's selected test queries concurrently, as one query leaves most cores idle.

    Queries on the edge-case dataset (``odd``) use a separate session with the
    ``many_partitions`` settings.
    """
    many_partitions_session = spark.newSession()
    for name, value in _MANY_PARTITIONS_CONF.items():
        many_partitions_session.conf.set(name, value)

    def run_query(query_case: Question) -> Answer:
        session = many_partitions_session if query_case.shop == "odd" else spark
        return Answer.of(query_case.query, session, data_dirs[query_case.shop])

    query_cases = dict.fromkeys(
        item.callspec.params["answer"]
        for item in request.session.items
        if item.module is request.module and "answer" in item.fixturenames
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {query_case: pool.submit(run_query, query_case) for query_case in query_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(request, pending_answers) -> Answer:
    """Return the result of the ``Question`` that the test is parametrized with."""
    return pending_answers[request.param].result()


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    for name, value in _MANY_PARTITIONS_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in _MANY_PARTITIONS_CONF:
        spark.conf.unset(name)
