"""Shared fixtures: a local Spark session and input data directories for the queries."""

import os

import pytest

from outskirts.operators import skew, tiles
from outskirts.session import get_session
from outskirts.sources.scratch import scratch_scope
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def session():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        # This time zone skips an hour for DST on 2025-03-09, which must not affect TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = get_session("outskirts-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def standard_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["standard", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tiny_slices(monkeypatch):
    """Treat any key with more than a few rows as a hot key, and set the broadcast threshold to zero."""
    monkeypatch.setattr(skew, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(skew, "SLICE_ROWS", 8)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower the tile limits so that a few hundred points produce a multi-level hierarchy, as billions would."""
    monkeypatch.setattr(tiles, "TILE_POINTS", 8)
    monkeypatch.setattr(tiles, "MAX_TOP_BOXES", 3)
