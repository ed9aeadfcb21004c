"""Raw CSV files, prepared sets and JSON messages. The corrupted text is made up for the tests."""

import json
import math
from itertools import groupby

import pytest

from foldwise.errors import InvalidHeaderError, InvalidRowError
from foldwise.plans.health.features import feature_vectors
from foldwise.plans.health.preparation import (
    export_balanced_split,
    csv_round_trip,
    prepare_delivery,
    prepare_datasets,
)
from foldwise.schema import ANSWERS, FEATURES
from foldwise.sources.csv_files import CsvRecords, read_numeric_csv
from tests.support import assert_matches_sql, collect_sorted_rows, write_files
from tests.tables import generate_edge_case_tables


def test_reads_column_names_from_header(spark, tmp_path):
    header = '\N{BYTE ORDER MARK}BMI,"a, b",c.d'
    lines = [header, "1,2.,.3", "", '" 4 ","5,5"', "1.2.3,,7,8", "9" * 400]
    write_files(tmp_path, {"wave.csv": lines})
    numeric_df = (
        CsvRecords.read(spark, str(tmp_path / "wave.csv"))
        .as_numbers()
        .drop("file_name")
    )
    assert numeric_df.columns == ["line_id", "BMI", "a, b", "c.d"]
    assert collect_sorted_rows(numeric_df) == [
        (2, 1.0, 2.0, 0.3),
        (4, 4.0, None, None),
        (5, None, None, 7.0),
        (6, None, None, None),
    ]


@pytest.mark.parametrize(
    "header", ["a,A", "a,,b", "", "a,line_id", "x" * 200_000], ids=len
)
def test_rejects_invalid_header(spark, tmp_path, header):
    with pytest.raises(InvalidHeaderError):
        CsvRecords.read(spark, write_files(tmp_path, {"wave.csv": [header, "1,2"]}))


def test_rejects_mismatched_headers_unless_columns_are_declared(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": ["x,y", "1,2"], "b.csv": ["y,x", "2,1"]}
    )
    with pytest.raises(InvalidHeaderError, match="b.csv"):
        CsvRecords.read(spark, input_dir)
    assert CsvRecords.read(spark, input_dir, declared=["x", "y"]).lines.count() == 2


def test_accepts_many_formatting_variants_of_same_header(spark, tmp_path):
    files = {f"{pad}.csv": [f'x{" " * pad}, "y"', "1,2"] for pad in range(101)}
    records = CsvRecords.read(spark, write_files(tmp_path, files))
    assert (records.columns, records.lines.count()) == (("x", "y"), 101)


def test_balanced_split_equalizes_classes_and_preserves_all_rows(
    spark, medium_dir, awkward_dir, empty_dir
):
    for data_dir in (empty_dir, awkward_dir, medium_dir):
        split_df = export_balanced_split(spark, data_dir)
        assert_matches_sql(
            split_df.drop("side", "fraction"), data_dir, "FROM survey_rows"
        )
    split_pdf = split_df.toPandas()
    minority_count = (split_pdf.smoker == 1).sum()
    for label in (0, 1):
        class_pdf = split_pdf[split_pdf.smoker == label]
        assert set(class_pdf.fraction) == {0.8 * minority_count / len(class_pdf)}
        assert abs(
            (class_pdf.side == "offline").sum() - 0.8 * minority_count
        ) < 2.5 * math.sqrt(len(class_pdf))
    assert set(split_pdf[~split_pdf.smoker.isin([0, 1])].side) == {"online"}


def test_raw_files_and_archived_lines_produce_same_splits(spark, awkward_dir, tmp_path):
    lines_by_file = groupby(
        generate_edge_case_tables()["survey_lines"], lambda line: line[1]
    )
    files = {
        f"{index}.csv": [row[2] for row in rows]
        for index, (_, rows) in enumerate(lines_by_file)
    }
    raw_dir, offline_dir, online_dir = (
        str(tmp_path / name) for name in ("raw", "offline", "online")
    )
    write_files(tmp_path / "raw", files)
    prepare_datasets(spark, raw_dir, offline_dir, online_dir)

    expected_df = prepare_delivery(spark, awkward_dir)
    for split, split_dir in (("offline", offline_dir), ("online", online_dir)):
        actual_df = read_numeric_csv(spark, split_dir)
        assert actual_df.columns == [*ANSWERS, "id"]
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            expected_df.where(expected_df.side == split), *actual_df.columns
        )
    with pytest.raises(FileExistsError):
        prepare_datasets(spark, raw_dir, str(tmp_path / "new"), online_dir)
    assert not (tmp_path / "new").exists()


@pytest.mark.parametrize("header", ["a,b", "smoker,id"])
def test_preparation_rejects_missing_target_or_existing_id_column(
    spark, tmp_path, header
):
    raw_dir = write_files(tmp_path / "raw", {"wave.csv": [header, "1,2"]})
    with pytest.raises(InvalidHeaderError):
        prepare_datasets(
            spark, raw_dir, str(tmp_path / "offline"), str(tmp_path / "online")
        )


def test_existing_csv_directory_is_not_overwritten(spark, awkward_dir, tmp_path):
    write_files(tmp_path / "offline", {"keep.csv": ["a"]})
    with pytest.raises(FileExistsError):
        csv_round_trip(spark, awkward_dir, str(tmp_path))
    assert [path.name for path in (tmp_path / "offline").iterdir()] == ["keep.csv"]


def test_feature_vectors_job_writes_feature_list_and_quarantine(
    spark, awkward_dir, tmp_path
):
    vectors_df = feature_vectors(spark, awkward_dir, str(tmp_path))
    feature_list_df = spark.read.parquet(str(tmp_path / "feature_list"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(feature_list_df) == list(enumerate(FEATURES))
    assert quarantine_df.count() == 12
    assert vectors_df.count() + 12 == len(generate_edge_case_tables()["survey_rows"])
    with pytest.raises(InvalidRowError):
        feature_vectors(spark, awkward_dir, stop_on_incomplete=True)
