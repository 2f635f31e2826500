"""Tests for reading folders, HDF5 files and label files, and for writing tables safely."""

import io
import json
from importlib.util import find_spec
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PySparkException, PythonException

from songlab.plans import importing
from songlab.session import REWRITE_BYTES
from songlab.sources import storage
from songlab.sources.containers import HDF5_SIGNATURE
from songlab.sources.folders import read_folder_tree
from songlab.sources.resume import ResumableFolder
from songlab.sources.tables import OutputFolder, read_table, table_path, write_table
from songlab.sources.versioned import open_counter_table
from tests.checks import assert_same_rows, to_sorted_rows, settings, stored

# Synthetic datasets for a single HDF5 test file.
ARRAYS = {
    "metadata/songs": np.array(
        [("Café".encode(), 7)], [("title", "S40"), ("unused", "i4")]
    ),
    "analysis/songs": np.array(
        [(b"T1", 98.5, 11)], [("track_id", "S32"), ("tempo", "f8"), ("key", "i4")]
    ),
    "musicbrainz/songs": np.array([(1987,)], [("year", "i4")]),
    "metadata/artist_terms": np.array([b"rock", b"hard rock"], "S256"),
    "analysis/beats_start": np.array([0.5, 1.25]),
    "analysis/bars_start": np.array([]),
}


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def make_hdf5_bytes() -> bytes:
    buffer = io.BytesIO()
    with pytest.importorskip("h5py").File(buffer, "w") as h5_file:
        h5_file.update(ARRAYS)
    return buffer.getvalue()


def test_imports_valid_hdf5_files_and_rejects_corrupt_files(spark, tmp_path):
    # The second and third files are intentionally corrupt.
    write_file(tmp_path / "in/A/B/C/good.h5", make_hdf5_bytes())
    write_file(tmp_path / "in/A/cut.h5", make_hdf5_bytes()[:100])
    write_file(tmp_path / "in/text.h5", b"not a container")
    write_file(tmp_path / "in/A/notes.txt", make_hdf5_bytes())
    files = importing.run_unpacking(
        spark, str(tmp_path / "in"), str(tmp_path / "files")
    )
    assert sorted(
        error is None for (error,) in to_sorted_rows(files.select("error"))
    ) == [0, 0, 1]

    files_path = table_path(str(tmp_path / "files"), "song_files")
    songs = importing.run_import(spark, files_path, str(tmp_path / "raw"))
    columns = "track_id title tempo key year artist_terms beats_start bars_start tatums_start release"
    expected = (
        "T1",
        "Café",
        98.5,
        11,
        1987,
        ["rock", "hard rock"],
        [0.5, 1.25],
        [],
        None,
        None,
    )
    assert_same_rows(songs.select(columns.split()), [expected])
    assert (
        stored(tmp_path / "raw", "rejected_files")["reason"].to_pylist()
        == ["unreadable"] * 2
    )


def test_non_hdf5_file_is_flagged_without_failing_job(spark, tmp_path):
    write_file(tmp_path / "in/deep/down/text.h5", b"not a container")
    files = importing.run_unpacking(
        spark, str(tmp_path / "in"), str(tmp_path / "files")
    )
    assert_same_rows(
        files.select("analysis", "error"), [(None, "ValueError('not an HDF5 file')")]
    )


@pytest.mark.skipif(find_spec("h5py") is not None, reason="h5py is installed")
def test_missing_h5py_fails_job_instead_of_rejecting_files(spark, tmp_path):
    write_file(tmp_path / "in/song.h5", HDF5_SIGNATURE)
    with pytest.raises(PythonException, match="need h5py"):
        importing.run_unpacking(spark, str(tmp_path / "in"), str(tmp_path / "files"))


def test_reads_nested_folders_recursively(spark, tmp_path):
    root = tmp_path / "a root"
    folders = ["", "2024", "2024/03/07", "odd +%20 é/x=1"]
    for file_id, folder in enumerate(folders):
        write_file(
            root / folder / "songs.json", json.dumps({"file_id": file_id}).encode()
        )
        write_file(root / folder / "songs.json.bak", b'{"file_id": 99}')
    (root / "empty").mkdir()
    records = read_folder_tree(spark, str(root)).select("file_id", "folder")
    assert_same_rows(records, list(enumerate(folders)))


def test_label_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    lines = [f"T{line_number}\trock\t0.5" for line_number in range(2, 400)]
    write_file(
        tmp_path / "in/a.txt",
        "\n".join(["track_id\tgenre\tconfidence", *lines]).encode(),
    )
    write_file(
        tmp_path / "in/more/b.txt",
        b"track_id\tgenre\tconfidence\r\n\r\nT3\t\tn/a\r\nT4\tpop\r\n",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        labels = importing.run_label_import(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    expected = [
        (line_number, f"T{line_number}", "rock", 0.5) for line_number in range(2, 400)
    ]
    assert_same_rows(labels.drop("file_name"), [*expected, (3, "T3", None, None)])
    malformed = stored(tmp_path / "out", "malformed_lines").drop_columns("file_name")
    assert_same_rows(malformed, [(2, "", 1), (4, "T4\tpop", 2)])


def test_overwrite_requires_replace_flag_and_backs_up_old_table(spark, tmp_path):
    OutputFolder(spark, str(tmp_path)).write("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), table_path(str(tmp_path), "numbers"))
    new_df = OutputFolder(spark, str(tmp_path), replace=True).write(
        "numbers", spark.range(5)
    )
    (backup_path,) = (tmp_path / storage.REPLACED_FOLDER).iterdir()
    assert (new_df.count(), read_table(spark, str(backup_path)).count()) == (5, 3)


def test_table_is_preserved_until_overwrite_completes(spark, tmp_path):
    path = table_path(str(tmp_path), "numbers")
    old_df = write_table(spark.range(3), path)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write_table(old_df.selectExpr("1 / id AS id"), path, replace=True)
    new_df = write_table(old_df.selectExpr("id + 1 AS id"), path, replace=True)
    assert_same_rows(new_df, [(1,), (2,), (3,)])


@pytest.mark.parametrize("rewrite_bytes", [0, REWRITE_BYTES.default])
def test_versioned_table_ignores_replayed_and_uncommitted_steps(
    spark, tmp_path, rewrite_bytes
):
    table = open_counter_table(spark, str(tmp_path), "id long", ["n"])
    assert table.last_step() is None and table.read().isEmpty()

    def make_increments(n_rows: int):
        return spark.range(n_rows).selectExpr("id", "1L AS n")

    with settings(spark, {REWRITE_BYTES.key: rewrite_bytes}):
        for step, n_rows in [(0, 4), (1, 1), (1, 1), (2, 2), (3, 3), (0, 4), (4, 1)]:
            table.apply(step, make_increments(n_rows))
        step_dirs = sorted(tmp_path.iterdir())
        assert any("changes" in step_dir.name for step_dir in step_dirs) == (
            rewrite_bytes == 0
        )
        assert any("whole" in step_dir.name for step_dir in step_dirs[1:])

        (step_dirs[-1] / "_SUCCESS").unlink()
        assert_same_rows(table.read(), [(0, 4), (1, 3), (2, 2), (3, 1)])
        table.apply(4, make_increments(1))
        assert_same_rows(table.read(), [(0, 5), (1, 3), (2, 2), (3, 1)])


def test_resumable_job_rejects_folder_from_another_job(spark, tmp_path):
    write_file(tmp_path / "notes.txt", b"someone else's")
    with pytest.raises(FileExistsError, match="another job"):
        ResumableFolder(spark, str(tmp_path), seed=1)


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(storage.CHECKPOINT_SETTING, checkpoint_dir)
    assert storage.scratch_folder(spark, "test").startswith(root)
    initial_names = set(storage.list_names(spark, checkpoint_dir))
    df = storage.checkpoint(spark.range(3))
    assert (
        set(storage.list_names(spark, checkpoint_dir)) - initial_names
        and df.count() == 3
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
