"""Tests for rating file ingestion and the output of the rating jobs."""

from collections import Counter
from pathlib import Path

import pytest

from foldwise.errors import MalformedLineError
from foldwise.operators.splits import Holdout
from foldwise.plans.ratings import dataset, ingest, release, splits
from foldwise.plans.ratings.sql import RELEASED_RATINGS
from foldwise.sources.ratings import FIELDS, read_ratings
from foldwise.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    read_part_file_lines,
    collect_sorted_rows,
    write_files,
)
from tests.tables import generate_edge_case_tables

RATINGS = generate_edge_case_tables()["ratings"]


def format_sorted_lines(ratings):
    def nulls_first_key(row):
        return [(value is not None, value) for value in (row[1], row[2], row[0])]

    sorted_rows = sorted(ratings, key=nulls_first_key)
    return [
        "\t".join("" if value is None else str(value) for value in row[1:])
        for row in sorted_rows
    ]


def get_expected_holdout(holdout):
    counts_by_user, test_rows = {}, []
    for row in RATINGS:
        counts_by_user[row[1]] = counts_by_user.get(row[1], 0) + 1
        if (
            row[1] is not None
            and holdout.start <= counts_by_user[row[1]] <= holdout.stop
        ):
            test_rows.append(row)
    return test_rows[: holdout.max_test or None]


def assert_split_matches(output_dir, name, test_rows):
    assert read_part_file_lines(output_dir / f"{name}.test") == format_sorted_lines(
        test_rows
    )
    assert read_part_file_lines(output_dir / f"{name}.base") == format_sorted_lines(
        set(RATINGS) - set(test_rows)
    )


def test_malformed_line_raises_or_is_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = ["1\t2\t3\t4", "1\t2\tthree\t4", f"+{2**40}\t02\t9\t-4\textra", ""]
    input_dir = write_files(tmp_path / "in", {"ratings.tsv": lines})
    with pytest.raises(MalformedLineError, match="line 2 .*ratings.tsv: bad_number"):
        read_ratings(spark, input_dir)
    quarantine_dir = str(tmp_path / "quarantine")
    ratings_df = read_ratings(spark, input_dir, quarantine_dir)
    assert collect_sorted_rows(ratings_df) == [(1, 1, 2, 3, 4), (3, 2**40, 2, 9, -4)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(quarantine_dir), "line_id", "line_text", "reason"
    )
    assert quarantined_rows == [(2, lines[1], "bad_number"), (4, "", "short")]


def test_strict_load_excludes_all_rows_of_rejected_files(spark, awkward_dir, tmp_path):
    ingest.load_files_strict(spark, awkward_dir, str(tmp_path))
    loaded_df = spark.read.parquet(str(tmp_path / "ratings"))
    assert collect_sorted_rows(loaded_df.groupBy("file_name").count()) == [
        ("clean.tsv", 153)
    ]


def test_release_randomizes_row_order_and_preserves_values(
    spark, awkward_dir, medium_dir, empty_dir
):
    for data_dir in (empty_dir, awkward_dir, medium_dir):
        release_df = release.publish_dataset(spark, data_dir)
        assert_matches_sql(release_df.drop("line_no"), data_dir, RELEASED_RATINGS)
    release_pdf = release_df.select("line_no", "user_no", "movie_no").toPandas()
    assert sorted(release_pdf.line_no) == [*range(1, len(release_pdf) + 1)]
    assert release_pdf.corr().line_no[1:].abs().max() < 5 / len(release_pdf) ** 0.5


def test_release_writes_genres_occupations_and_counts(spark, awkward_dir, tmp_path):
    release_pdf = release.publish_dataset(spark, awkward_dir, str(tmp_path)).toPandas()
    counts = {
        "users": release_pdf.user_no.max(),
        "movies": release_pdf.movie_no.max(),
        "ratings": len(release_pdf),
    }
    assert read_part_file_lines(tmp_path / "release/counts") == [
        f"{counts[name]}|{name}" for name in counts
    ]
    assert read_part_file_lines(tmp_path / "release/occupations") == sorted(
        set(release_pdf.occupation)
    )
    assert read_part_file_lines(tmp_path / "release/genres")[:2] == ["Off|0", "First|1"]
    with pytest.raises(FileExistsError):
        release.publish_dataset(spark, awkward_dir, str(tmp_path))


def test_merge_ratings_is_idempotent(spark, awkward_dir, tmp_path):
    history_df, lines_df = (
        read_table(spark, awkward_dir, name) for name in ("ratings", "rating_lines")
    )
    merged_df = ingest.merge_ratings(history_df, lines_df, str(tmp_path))
    expected = collect_sorted_rows(merged_df, *FIELDS)
    remerged_df = ingest.merge_ratings(merged_df, lines_df, str(tmp_path))
    assert collect_sorted_rows(remerged_df, *FIELDS) == expected
    assert len(set(collect_sorted_rows(remerged_df, "seq_no"))) == len(expected)


def test_fold_files_are_sorted_complete_and_overwritten(
    spark, awkward_dir, tmp_path, large_data_paths
):
    write_files(tmp_path / "fold1.test", {"part-stale": ["from an earlier run"]})
    splits.five_fold_files(spark, awkward_dir, str(tmp_path))
    for fold in range(5):
        test_rows = [
            row
            for index, row in enumerate(RATINGS)
            if 5 * index // len(RATINGS) == fold
        ]
        assert_split_matches(tmp_path, f"fold{fold + 1}", test_rows)


def test_fold_write_tasks_are_sized_by_total_output_lines(
    spark, awkward_dir, tmp_path, monkeypatch
):
    target_lines = len(RATINGS) // 4
    monkeypatch.setattr(
        "foldwise.sources.ratings.LINES_PER_TASK", (target_lines, target_lines)
    )
    splits.five_fold_files(spark, awkward_dir, str(tmp_path))
    lines_by_task = Counter()
    for part_file in tmp_path.glob("fold*/part-*"):
        lines_by_task[part_file.name.split("-")[1]] += len(
            part_file.read_text().splitlines()
        )
    assert lines_by_task.total() == 5 * len(RATINGS)
    assert max(lines_by_task.values()) <= 1.5 * target_lines
    assert_split_matches(tmp_path, "fold1", RATINGS[: (len(RATINGS) + 4) // 5])


def test_holdout_files_respect_range_and_limit(spark, awkward_dir, tmp_path):
    holdouts = [
        Holdout("all", 11, 20),
        Holdout("few", 2, 5, 30),
        Holdout("none", 5_000, 5_001, 9),
    ]
    splits.write_holdouts(
        read_table(spark, awkward_dir, "ratings"), str(tmp_path), holdouts
    )
    for holdout in holdouts:
        assert_split_matches(tmp_path, holdout.name, get_expected_holdout(holdout))


def test_export_is_globally_sorted_across_part_files(
    spark, awkward_dir, tmp_path, large_data_paths
):
    dataset.export_sorted_ratings(spark, awkward_dir, str(tmp_path))
    assert len(list(Path(tmp_path, "sorted").glob("part-*"))) > 10
    assert read_part_file_lines(tmp_path / "sorted") == format_sorted_lines(RATINGS)


def test_id_maps_restore_original_ids(spark, awkward_dir, tmp_path):
    indexed_df = dataset.assign_dense_ids(spark, awkward_dir, str(tmp_path))
    for entity in ("user", "movie"):
        id_map_df = spark.read.parquet(str(tmp_path / f"{entity}_ids"))
        restored_df = indexed_df.drop(f"{entity}_id").join(
            id_map_df, f"{entity}_index", "left"
        )
        assert collect_sorted_rows(
            restored_df, *indexed_df.columns
        ) == collect_sorted_rows(indexed_df)


def test_cleaning_is_idempotent(spark, medium_dir):
    cleaned_df = dataset.clean_dataset(spark, medium_dir)
    recleaned_df = dataset.clean_ratings(
        cleaned_df, read_table(spark, medium_dir, "viewers")
    )
    assert recleaned_df.count() == cleaned_df.count() > 0
