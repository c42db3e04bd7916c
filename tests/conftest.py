import os
from itertools import takewhile

import pytest

from orderlens.session import get_or_create_session
from orderlens.sources.tables import read_orders
from orderlens.sources.versioned import VersionedTable
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # Disable checksum files: without native libraries, Hadoop spawns a process for every local file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
    }
    # Two attempts per task, so that tests can make the first one fail.
    session = get_or_create_session("local[4,2]", settings)
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_real_database(monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_orders(spark, small_dir):
    return read_orders(spark, small_dir)


@pytest.fixture(scope="session")
def medium_orders(spark, medium_dir):
    return read_orders(spark, medium_dir)


@pytest.fixture(scope="session")
def nine_orders(spark):
    return samples.orders(spark, samples.NINE_ORDERS)


@pytest.fixture(scope="session")
def no_orders(spark):
    return samples.orders(spark, [])


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast, to simulate cluster-scale joins."""
    monkeypatch.setattr("orderlens.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("orderlens.operators.joins.HOT_KEYS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that takes a table's path suffix and makes its next write fail just before the commit."""

    def inject_failure(path_suffix: str) -> None:
        original_publish = VersionedTable._publish

        def failing_publish(table, version):
            if table.folder.endswith(path_suffix) and version.folders:
                monkeypatch.setattr(VersionedTable, "_publish", original_publish)
                raise InterruptedError("stopped by the test")
            original_publish(table, version)

        monkeypatch.setattr(VersionedTable, "_publish", failing_publish)

    return inject_failure


@pytest.fixture
def rows_read(spark):
    """Return a function that runs a callable and counts the rows its Spark tasks read from files."""
    context = spark._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_latest_stages():
        context.listenerBus().waitUntilEmpty()
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, [])
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    def count_input_rows(action) -> int:
        last_stage_id = next(iter_latest_stages()).stageId()
        action()
        return sum(
            stage.inputRecords()
            for stage in takewhile(
                lambda s: s.stageId() > last_stage_id, iter_latest_stages()
            )
        )

    return count_input_rows
