"""Read the standard Parquet tables and build small DataFrames from literals."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise import paths
from foldwise.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a single file or a directory."""
    return paths.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, map(pa.array, columns)))), struct_type
    )
