import os
from pathlib import Path

import pytest

from tabulark.frames import create_local_df
from tabulark.operators.joins import BROADCAST_BYTES_SETTING
from tabulark.operators.ordered import BLOCK_ROWS_SETTING
from tabulark.session import build_local_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        4,
        "6g",
        {"spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def table(spark):
    """Build a DataFrame from literal rows."""
    return lambda rows, schema: create_local_df(spark, rows, schema)


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size and broadcast threshold so that small tables exercise the large-table code paths."""
    spark.conf.set(BLOCK_ROWS_SETTING, "7")
    spark.conf.set(BROADCAST_BYTES_SETTING, "1")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def limit(spark, request):
    """Override one of the library's limits for the duration of a test."""

    def set_limit(limit_config, value):
        spark.conf.set(limit_config.setting, str(value))
        request.addfinalizer(lambda: spark.conf.unset(limit_config.setting))

    return set_limit
