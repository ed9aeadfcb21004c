"""Fixtures for the corpus operators."""

import duckdb
import pytest

from foldwise.llm.tables import TABLES


@pytest.fixture(scope="session")
def corpus_sql(medium_dir):
    """Yield a function that runs DuckDB SQL against the corpus tables and returns sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        yield lambda sql: sorted(connection.sql(sql).fetchall())
