import os
from pathlib import Path

import pytest

from cardscope.runtime.scratch import new_scratch_path
from cardscope.runtime.session import build_session
from cardscope.runtime.settings import MIN_PIECE_ROWS
from tests.support import learnable_tables, odd_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -Xmn1g",
        # Every aggregation and sort allocates a memory page up front, which is 64 MB by default.
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("cardscope-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    tables, _ = learnable_tables.build_tables()
    return write_tables(tmp_path_factory.mktemp("learnable"), **tables)


@pytest.fixture(scope="session")
def true_scores():
    """Return the ground-truth loyalty score of every card in ``learnable_dir``, including test cards."""
    _, scores = learnable_tables.build_tables()
    return scores


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_hot_keys(setting):
    """Detect hot keys by row fraction alone, so small tables exercise the skew-handling code paths."""
    setting(MIN_PIECE_ROWS.name, "1")


@pytest.fixture
def new_scratch_tables(spark):
    """Return a function that lists the scratch tables created by the test that still exist."""
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("scratch-*"))
    return lambda: set(scratch_dir.glob("scratch-*")) - existing_paths
