"""Check that a fixed target path holds exactly one complete published version, even after a failure."""

from unittest.mock import Mock

import pytest

from airtally.folders import Folder, ManagedFolder
from airtally.sources.targets import replace_target
from tests.comparing import collect_sorted_rows


def test_failed_write_or_swap_preserves_existing_data(spark, tmp_path, monkeypatch):
    def write_and_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("the cluster went away")

    target = Folder(spark, str(tmp_path / "target"))
    replace_target(target, spark.range(1).write.parquet)
    with pytest.raises(OSError):
        replace_target(target, write_and_fail)
    monkeypatch.setattr(
        ManagedFolder, "move_to", Mock(side_effect=OSError("the file system went away"))
    )
    with pytest.raises(OSError):
        replace_target(target, spark.range(5).write.parquet)
    assert collect_sorted_rows(spark.read.parquet(target.path)) == [(0,)]


def test_replace_target_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(FileExistsError):
        replace_target(Folder(spark, str(tmp_path)), spark.range(1).write.parquet)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
