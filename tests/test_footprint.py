"""Tests that full-dataset jobs do not materialize unnecessary copies of the data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from barcast.plans import training
from barcast.sources.scratch import get_checkpoint_folder
from tests.samples import random_walk, make_stored_bars


@pytest.fixture
def bars(spark):
    return make_stored_bars(spark, random_walk("a", 200, seed=1))


@pytest.fixture
def scratch_files(spark, bars):
    """Return a function that lists the intermediate files written during the test."""
    folder = Path(get_checkpoint_folder(spark))
    existing_files = set(folder.rglob("*.parquet"))
    return lambda: sorted(set(folder.rglob("*.parquet")) - existing_files)


def test_prepare_tables_materializes_clipped_values(bars, scratch_files, output):
    training.prepare_tables(bars, output)
    assert max(pq.read_table(scratch_files(), columns=["rsi"])["rsi"].to_pylist()) == 10
