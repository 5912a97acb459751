"""Tests for versioned tables, upserts, and ensuring that a run deletes only the files it wrote."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from riskweir.session import session_settings
from riskweir.sources import scratch
from riskweir.sources.files import RunFileManager
from riskweir.sources.merge import upsert
from tests.builders import timestamp_at, make_df
from tests.comparing import rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "id int, status string", rows).coalesce(1)


def test_unowned_paths_cannot_be_removed_moved_or_overwritten(spark, tmp_path):
    unowned_file = tmp_path / "precious.txt"
    file_manager = RunFileManager(spark)
    unowned_file.write_text("keep")
    with pytest.raises(PermissionError):
        file_manager.remove(str(unowned_file))
    with pytest.raises(PermissionError):
        file_manager.move(str(unowned_file), str(tmp_path / "elsewhere"))
    with pytest.raises(FileExistsError):
        file_manager.publish_text(str(unowned_file), "lose")
    assert (
        list(tmp_path.iterdir()) == [unowned_file]
        and unowned_file.read_text() == "keep"
    )


def test_scratch_uses_shared_directory_and_cleans_up_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    assert scratch.new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    (tmp_path / "of-another-job").mkdir()
    stage = scratch.Stage(spark.range(5), top=F.max("id"))
    assert (stage.count, stage.metrics["top"]) == (5, 4) and Path(
        stage.path
    ).is_relative_to(tmp_path)
    scratch.release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of-another-job"]


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_session_settings_are_restored_after_exception(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "new": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("new", None),
    ) == ("8", None)
