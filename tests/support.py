"""Test helpers for comparing results with DuckDB and reading job output."""

import math
from pathlib import Path

import duckdb

from foldwise.functions.columns import quoted
from foldwise.schema import TABLES


def run_sql(data_dir, sql):
    """Run a DuckDB query over the standard tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    """Run a DuckDB query and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def _sort_key(row):
    values = list(row.values())
    exact_values = [
        repr(value) for value in values if not isinstance(value, (float, list))
    ]
    return exact_values, [
        value for value in values if isinstance(value, float) and not math.isnan(value)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, column order and rows match a DuckDB query, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    row_pairs = zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    )
    for actual_row, expected_row in row_pairs:
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(*map(quoted, selected_df.columns)).collect()
    ]


def read_part_file_lines(directory):
    """Read the lines of all part files in a directory, in filename order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def write_files(directory, lines_by_filename):
    """Create the directory if needed, write each file's lines and return the directory path."""
    directory.mkdir(exist_ok=True)
    for filename, lines in lines_by_filename.items():
        (directory / filename).write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def compute_pairwise_auc(labeled_scores):
    """Compute ROC AUC from ``(label, score)`` tuples by comparing every positive-negative pair."""
    positives = [score for label, score in labeled_scores if label == 1]
    negatives = [score for label, score in labeled_scores if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
