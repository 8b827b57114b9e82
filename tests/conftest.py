"""Fixtures shared by all tests."""

import os

import pytest

from barcast.operators.skew import MIN_SLICE_ROWS_SETTING
from barcast.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not affect bar timestamps."""
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = create_local_session(8, conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the standard tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that even short series trigger skew handling."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def either_layout(request):
    """Run a test once with unsplit series and once with series split into slices."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
