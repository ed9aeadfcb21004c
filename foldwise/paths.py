"""Path utilities for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

join = posixpath.join
# Spark readers ignore files and directories whose names start with this prefix.
HIDDEN_PREFIX = "_"


def hidden_sibling_path(path: str, purpose: str) -> str:
    """Return a unique sibling of ``path`` that is ignored when reading the parent directory."""
    parent, name = posixpath.split(path.rstrip("/"))
    return join(parent, f"{HIDDEN_PREFIX}{purpose}-{name}-{uuid4().hex}")


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def _resolve_uri(spark: SparkSession, uri: str):
    sc = spark.sparkContext
    decoded = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(uri))
    return _resolve(spark, decoded.toString())


def to_metadata_file_path(spark: SparkSession, uri: str) -> str:
    """Convert a URI from ``inputFiles`` to the format used by ``_metadata.file_path``."""
    return _resolve_uri(spark, uri)[1].toUri().toString()


def read_first_bytes(spark: SparkSession, num_bytes: int, uri: str) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, given its ``inputFiles`` URI."""
    fs, hadoop_path = _resolve_uri(spark, uri)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (_resolve(spark, path) for path in (left, right))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def require_absent(spark: SparkSession, *output_paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in output_paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temp_dir(
    spark: SparkSession, parent: str, prefix: str = "foldwise"
) -> tuple[str, Callable[[], None]]:
    """Create a temporary directory under ``parent`` that is deleted on application exit.

    Returns its path and a cleanup function to delete it earlier.
    """
    path = join(parent, f"{prefix}-{uuid4().hex}")
    require_absent(spark, path)
    make_dir(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    require_absent(spark, target)
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a small directory, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIX))


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` ends in ``.parquet`` or has such files up to two levels below it."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    for pattern in ("*.parquet", "*/*.parquet"):
        fs, hadoop_path = _resolve(spark, join(path, pattern))
        if fs.globStatus(hadoop_path):
            return True
    return False
