import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.defined_queries import QUERIES
from tests.shops import write_edge_case_dataset, write_dataset
from tests.support import assert_matches_reference_sql
from tillhouse.session import RECOMMENDED_SETTINGS, build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Without native libraries, Hadoop spawns a process for every file it creates or renames.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_spark(spark) -> SparkSession:
    """Return a cluster-like session with automatic broadcast joins disabled and a time zone that observes DST."""
    session = spark.newSession()
    for config_key in filter(session.conf.isModifiable, RECOMMENDED_SETTINGS):
        session.conf.unset(config_key)
    session.conf.set("spark.sql.artifact.isolation.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to a dataset with two years of sales data."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_shop_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty_shop"), {})


@pytest.fixture(params=["shop_dir", "odd_shop_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session", autouse=True)
def comparisons(
    request, spark, cluster_spark, shop_dir, odd_shop_dir, empty_shop_dir
) -> Iterator[dict[tuple, Future]]:
    """Yield futures for the selected reference SQL comparisons, keyed by ``(shop, definition)``.

    A single query leaves most cores idle on these small datasets, so the comparisons run in a background thread pool.
    """
    datasets = {
        "usual": (spark, shop_dir),
        "odd": (cluster_spark, odd_shop_dir),
        "empty": (spark, empty_shop_dir),
    }

    def run_comparison(shop: str, definition: str) -> None:
        session, data_dir = datasets[shop]
        assert_matches_reference_sql(
            QUERIES[definition](session, data_dir), definition, data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if _is_definition_test(item)
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["shop"], case["definition"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_is_definition_test)


def _is_definition_test(item: pytest.Item) -> bool:
    return item.path.name == "test_definitions.py"
