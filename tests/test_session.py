"""Tests for how the library handles the configuration of a caller-provided SparkSession."""

from types import SimpleNamespace

import pytest

from barcast.session import limit_codegen_method_size
from barcast.sources.scratch import get_checkpoint_folder, materialize

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("65535", "65535")])
def test_codegen_method_limit_is_applied_only_when_unset(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(METHOD_LIMIT_SETTING, chosen)
    limit_codegen_method_size(session)
    assert session.conf.get(METHOD_LIMIT_SETTING) == expected


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(f"{checkpoint_dir}/" in path for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
