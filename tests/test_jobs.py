"""Test batch jobs end to end, including the CLI, idempotent upserts and restarts."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from songlab import cli, schemas
from songlab.plans import (
    end_to_end,
    exploration,
    exploration_sql,
    importing,
    importing_sql,
    labelling,
    labelling_sql,
    preparation,
    preparation_sql,
    training,
)
from songlab.plans.shared_sql import COMPLETE_FILES
from songlab.sources.tables import write_scratch_table, table_path
from tests import catalogs
from tests.catalogs import make_delivery, song
from tests.checks import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    settings,
    stored,
)


def test_every_file_is_imported_or_rejected(spark, odd_catalog, tmp_path):
    files_path = table_path(odd_catalog, "song_files")
    songs = importing.run_import(spark, files_path, str(tmp_path))
    assert (
        spark.read.parquet(table_path(str(tmp_path), "songs")).schema == schemas.SONGS
    )
    rejected = stored(tmp_path, "rejected_files")
    assert (
        songs.count() + rejected.num_rows == stored(odd_catalog, "song_files").num_rows
    )
    assert_same_rows(
        run_sql(odd_catalog, importing_sql.REJECTED_FILES),
        set(to_sorted_rows(rejected)),
    )
    with pytest.raises(FileExistsError):
        importing.run_import(spark, files_path, str(tmp_path))


def test_imports_multiple_tables_by_glob_pattern(spark, tmp_path):
    for i, track_id in enumerate("AB"):
        catalogs.write(
            tmp_path / "in" / track_id, song_files=[make_delivery(i, song(track_id))]
        )
    songs = importing.run_import(
        spark, f"{tmp_path}/in/*/song_files.parquet", f"{tmp_path}/out"
    )
    assert_same_rows(songs.select("track_id"), [("A",), ("B",)])


def test_quarantine_preserves_source_columns(spark, small_catalog, tmp_path):
    importing.run_quarantine(
        spark, table_path(small_catalog, "song_files"), str(tmp_path)
    )
    quarantine = stored(tmp_path, "quarantine")
    files = stored(small_catalog, "song_files")
    assert quarantine.num_rows > 0
    assert quarantine.column_names == [*files.column_names, "reason"]
    assert quarantine["analysis"].type == files["analysis"].type


@pytest.mark.parametrize("catalog", ["odd_catalog", "empty_catalog"])
def test_preparation_profiles_songs_before_cleaning(spark, request, tmp_path, catalog):
    data_dir = request.getfixturevalue(catalog)
    preparation.run_preparation(spark, table_path(data_dir, "songs"), str(tmp_path))
    reference_queries = {
        "missing_values": preparation_sql.MISSING_VALUES,
        "empty_lists": preparation_sql.EMPTY_LISTS,
        "prepared": f"SELECT * EXCLUDE year FROM ({preparation_sql.PREPARED_SONGS})",
    }
    for name, sql in reference_queries.items():
        assert_same_rows(stored(tmp_path, name), run_sql(data_dir, sql))
    assert stored(tmp_path, "summary").num_rows == 18


def test_pruning_drops_columns_and_preserves_row_count(spark, small_catalog, tmp_path):
    preparation.run_column_pruning(
        spark, table_path(small_catalog, "songs"), str(tmp_path)
    )
    before = stored(small_catalog, "songs")
    after = stored(tmp_path, "songs")
    sparse = {
        "artist_latitude",
        "artist_location",
        "artist_longitude",
        "song_hotttnesss",
    }
    assert set(before.column_names) - set(after.column_names) == {
        *sparse,
        "danceability",
        "energy",
    }
    assert after.num_rows == before.num_rows


def test_chart_tables_use_only_tracks_with_valid_year(
    spark, odd_catalog, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        exploration, "scratch_folder", lambda spark, purpose: f"{tmp_path}/charts"
    )
    exploration.explore_catalog(spark, odd_catalog)
    tables = catalogs.make_edge_case_tables()
    dated = {
        row["track_id"]: row for row in tables["songs"] if (row["year"] or 0) > 1920
    }
    data_dir = catalogs.write(
        tmp_path / "dated", **{**tables, "songs": list(dated.values())}
    )
    reference_queries = {
        "series": exploration_sql.CHART_SERIES,
        "histograms": exploration_sql.HISTOGRAMS,
        "pair_densities": exploration_sql.PAIR_DENSITIES,
        "correlations": exploration_sql.CORRELATIONS,
        "topic_clouds": exploration_sql.TOPIC_CLOUDS,
    }
    assert {path.stem for path in (tmp_path / "charts").iterdir()} == set(
        reference_queries
    )
    for name, sql in reference_queries.items():
        assert_same_rows(stored(tmp_path / "charts", name), run_sql(data_dir, sql))


def test_stored_labelling_deduplicates_tracks_and_preserves_columns(
    spark, odd_catalog, tmp_path
):
    paths = [table_path(odd_catalog, name) for name in ("songs", "topic_terms")]
    labelling.run_stored_labelling(spark, *paths, str(tmp_path))
    sql = f"SELECT DISTINCT * FROM songs JOIN ({labelling_sql.VOTED_GENRES}) USING (track_id)"
    assert_same_rows(stored(tmp_path, "labelled"), run_sql(odd_catalog, sql))


def test_every_complete_file_has_genre_and_prediction(spark, odd_catalog):
    actual = end_to_end.files_to_genre_model(spark, odd_catalog).toArrow()
    expected = run_sql(odd_catalog, f"SELECT file_id, track_id FROM {COMPLETE_FILES}")
    assert_same_rows(actual.drop_null().select(["file_id", "track_id"]), expected)


@pytest.mark.parametrize("tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_upsert_is_idempotent_and_handles_partial_writes_and_late_data(
    spark, tmp_path, tuning
):
    base = catalogs.write(tmp_path / "base", songs=[song("A"), song("A"), song("B")])
    catalog = tmp_path / "catalog"

    def upsert(name: str, *files: dict) -> list[tuple]:
        files_path = table_path(
            catalogs.write(tmp_path / name, song_files=files), "song_files"
        )
        merged = importing.run_upsert(
            spark, table_path(base, "songs"), files_path, str(catalog)
        )
        return to_sorted_rows(merged.select("track_id", "action", "title"))

    def export_titles() -> list[tuple]:
        songs = importing.run_catalog_export(
            spark, str(catalog), f"{tmp_path}/out", replace=True
        )
        assert songs.schema == schemas.SONGS
        return to_sorted_rows(songs.select("track_id", "title"))

    first = [
        make_delivery(1, song("B", title=None), hours=5),
        make_delivery(2, song("C", title="new")),
    ]
    late = [
        make_delivery(3, song("B", title="older"), hours=1),
        make_delivery(4, song("C", title="newer")),
    ]
    unchanged = ("A", "kept", "Title")
    with settings(spark, tuning):
        assert upsert("first", *first) == [
            unchanged,
            ("B", "updated", None),
            ("C", "inserted", "new"),
        ]
        upsert("again", *first)
        assert export_titles() == [("A", "Title"), ("B", None), ("C", "new")]

        upsert("stopped", *late)
        (max(catalog.glob("*.parquet")) / "_SUCCESS").unlink()
        assert export_titles() == [("A", "Title"), ("B", None), ("C", "new")]
        assert upsert("late", *late) == [
            unchanged,
            ("B", "updated", None),
            ("C", "updated", "newer"),
        ]


def test_interrupted_pipeline_resumes_and_beats_baseline(
    spark, large_catalog, tmp_path, monkeypatch
):
    def fail_after_partial_write(spark, prepared, folder, **options):
        spark.range(1).write.parquet(table_path(folder, "labelled"))
        raise InterruptedError

    files_path = table_path(large_catalog, "song_files")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "run_labelling", fail_after_partial_write)
        end_to_end.run_all_stages(spark, files_path, str(tmp_path))
    completed = {
        stage: set((tmp_path / stage).rglob("*")) for stage in ("import", "prepare")
    }

    rows = end_to_end.run_all_stages(spark, files_path, str(tmp_path)).collect()
    assert all(
        set((tmp_path / stage).rglob("*")) == paths
        for stage, paths in completed.items()
    )
    prepared_ids = stored(tmp_path / "prepare", "prepared")["file_id"].to_pylist()
    assert sorted(row.file_id for row in rows) == sorted(set(prepared_ids))
    track_splits = defaultdict(set)
    for row in rows:
        track_splits[row.track_id].add(row.split)
    assert len(track_splits) < len(rows) and all(
        len(splits) == 1 for splits in track_splits.values()
    )

    majority_baseline = max(Counter(row.genre for row in rows).values()) / len(rows)
    accuracy = fmean(
        row.genre == row.predicted_genre for row in rows if row.split == "test"
    )
    assert majority_baseline <= 0.5 and accuracy >= majority_baseline + 0.1


def test_cli_runs_chained_jobs(spark, tiny_catalog, tmp_path, capsys):
    commands = """
        import {data}/song_files.parquet {out}/raw
        prepare {out}/raw/songs.parquet {out}/clean
        prepare {data}/songs.parquet {out}/clean --replace
        label {prepared} {out}/topics --genres loud soft --seed 2
        label-stored {data}/songs.parquet {topics} {out}/voted
        update-topics {data}/songs.parquet {topics} {out}/updated
        refit-topics {data}/songs.parquet {out}/updated/topic_terms.parquet {out}/refitted
        stream-label {data}/song_files.parquet {out}/refitted/topic_terms.parquet {out}/streamed
        explore {dated} {labelled} {topics} {out}/charts
        train {labelled} {out}/tree decision_tree:max_depth=2,4 --folds 2
        assemble {labelled} {out}/plain
        tune {out}/plain/matrix.parquet {out}/tuned decision_tree:max_depth=2 --folds 2
        show {out}/tree/report.parquet
        score {out}/tree/model {prepared} {out}/scored
        join-genres {prepared} {data}/song_genres.parquet {out}/known
        report genre_counts {data} {out}/report
        stream-terms {data}/songs.parquet {out}/terms --bytes-per-batch 1
    """
    paths = {
        "data": tiny_catalog,
        "out": tmp_path,
        "prepared": f"{tmp_path}/clean/prepared.parquet",
        "dated": f"{tmp_path}/clean/prepared_with_year.parquet",
        "topics": f"{tmp_path}/topics/topic_terms.parquet",
        "labelled": f"{tmp_path}/topics/labelled.parquet",
    }
    for command in commands.strip().splitlines():
        cli.main([arg.format(**paths) for arg in command.split()])

    assert "|decision_tree|" in capsys.readouterr().out
    prepared = stored(tmp_path / "clean", "prepared")
    labelled = stored(tmp_path / "topics", "labelled")
    assert labelled.column_names == [*prepared.column_names, "genre"]
    assert set(stored(tmp_path / "topics", "top_terms")["k"].to_pylist()) == {
        2,
        3,
        5,
        8,
        10,
    }
    for table in ("voted/labelled", "refitted/song_topics", "streamed/file_genres"):
        assert set(stored(tmp_path, table)["genre"].drop_null().to_pylist()) == {
            "loud",
            "soft",
        }
    assert set(stored(tmp_path / "tree", "search")["max_depth"].to_pylist()) == {2, 4}
    assert sorted(stored(tmp_path / "tuned", "report")["split"].to_pylist()) == [
        "test",
        "train",
    ]
    assert set(stored(tmp_path / "charts", "topic_clouds")["topic"].to_pylist()) == {
        0,
        1,
    }
    assert stored(tmp_path / "charts", "correlations").num_rows == 78
    predictions = stored(tmp_path / "scored", "predictions")
    assert (
        predictions.num_rows == labelled.num_rows == len(prepared["track_id"].unique())
    )
    assert set(predictions["predicted_genre"].to_pylist()) <= {"loud", "soft"}
    assert stored(tmp_path / "known", "labelled").num_rows == labelled.num_rows
    assert sum(
        stored(tmp_path / "report", "genre_counts")["share"].to_pylist()
    ) == pytest.approx(1)
    assert list((tmp_path / "terms" / "term_counts").iterdir())


def test_cli_exits_with_error_message_on_invalid_input(spark, tiny_catalog, tmp_path):
    labelled = write_scratch_table(training.load_labelled_tracks(spark, tiny_catalog))
    output = str(tmp_path / "output")
    missing_path = str(tmp_path / "nowhere")
    error_cases = {
        "missing columns": ["prepare", table_path(tiny_catalog, "song_files"), output],
        "does not exist": ["prepare", missing_path, output],
        "holds no catalogue": ["export-catalog", missing_path, output],
        "at least two folds": ["train", labelled, output, "perceptron", "--folds", "1"],
    }
    for expected_error, command in error_cases.items():
        with pytest.raises(SystemExit, match=expected_error):
            cli.main(command)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "usage: songlab" in capsys.readouterr().out
