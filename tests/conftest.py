import os
from pathlib import Path

import pytest

from carebill import Store, build_session, read_tables
from tests import awkward, practice
from tests.support import write_dataset

# The tests run thousands of tiny stages, each generating classes and allocating memory pages.
SMALL_DATA_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g -XX:+UseParallelGC -Xms2g"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST gaps, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            **SMALL_DATA_SPARK_CONF,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so that tiny inputs span several partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows():
    return awkward.make_rows(seed=1)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, awkward_rows):
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def awkward_db(spark, awkward_folder):
    return read_tables(spark, awkward_folder)


@pytest.fixture(scope="session")
def practice_folder(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("practice"), practice.ROWS)


@pytest.fixture(scope="session")
def db(spark, practice_folder):
    """The tables of the small, clean practice dataset."""
    return read_tables(spark, practice_folder)


@pytest.fixture
def store(spark, tmp_path, practice_folder):
    """A store initialized from the practice dataset, at a path that needs escaping."""
    return Store(spark, str(tmp_path / "the store")).attach(practice_folder)
