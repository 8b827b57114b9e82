"""Fixtures for the corpus operators."""

import pytest

from barcast.llm.frames import BROADCAST_SETTING


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use three partitions, which exercises every shuffle at less cost than one per core."""
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.leafNodeDefaultParallelism")
    original_partitions = spark.conf.get(conf_keys[0])
    for key in conf_keys:
        spark.conf.set(key, "3")
    yield
    spark.conf.set(conf_keys[0], original_partitions)
    spark.conf.unset(conf_keys[1])


@pytest.fixture
def no_broadcasts(spark, tiny_slices):
    """Simulate a large corpus by forcing shuffle joins and salting every hot key."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test once with broadcast joins and once with salted shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
