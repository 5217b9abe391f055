import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyarrow import parquet

from fleetgauge.schema import TABLE_SCHEMAS
from fleetgauge.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import arrow_table

# These settings only reduce the fixed overhead of many small queries and files.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)
LOW_OVERHEAD_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        **LOW_OVERHEAD_CONF,
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={spark_dir}",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("fleetgauge-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def running_cases(spark):
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, running_cases, tmp_path_factory):
    """Run `check(tmp_dir, **parameters)` concurrently for all selected cases of this test and wait for the current one.

    Small queries spend most of their time in planning, which uses one core. Cases must not change the session config.
    """
    pool, futures = running_cases

    def submit_and_wait(check):
        if request.node not in futures:
            for case in (
                item
                for item in request.session.items
                if item.function is request.function
            ):
                futures[case] = pool.submit(
                    check, tmp_path_factory.mktemp("case"), **case.callspec.params
                )
        futures[request.node].result()

    return submit_and_wait


def get_dataset_path(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory):
    """Copy the small dataset, storing each table as a directory with a second file of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        (data_dir / f"{name}.parquet").mkdir()
        base_table = parquet.read_table(f"{small_dir}/{name}.parquet")
        parquet.write_table(base_table, data_dir / f"{name}.parquet" / "usual.parquet")
        parquet.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]),
            data_dir / f"{name}.parquet" / "awkward.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        parquet.write_table(arrow_table([], schema), data_dir / f"{name}.parquet")
    return str(data_dir)
