"""Store outputs and intermediate results on shared storage so they survive executor loss."""

import gc
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldwise import paths

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, using it as the checkpoint directory if none is set.

    Only local sessions may omit the setting; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir, _ = paths.make_temp_dir(spark, f"file:{tempfile.gettempdir()}")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that lasts until the application ends."""
    scratch_dir, _ = paths.make_temp_dir(spark, ensure_shared_dir(spark))
    return scratch_dir


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` in ``output_dir``, or in a scratch directory if none is given."""
    return paths.join(output_dir or create_scratch_dir(spark), name)


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a staging path to write to, and move it to ``path`` if the block succeeds.

    Readers never see partial output, and a failed run leaves the previous output in place. An
    existing ``path`` is an error unless ``replace`` is set, in which case it is moved to a hidden
    ``_replaced-...`` sibling directory; nothing is deleted.
    """
    if not replace:
        paths.require_absent(spark, path)
    staging_path = paths.hidden_sibling_path(path, "draft")
    yield staging_path
    if replace and paths.exists(spark, path):
        paths.move(spark, path, paths.hidden_sibling_path(path, "replaced"))
    paths.move(spark, staging_path, path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but overwrite any table at ``path``, even if ``rows`` reads from it.

    Fails if ``path`` holds anything else, so that a mistyped path does not replace unrelated data.
    """
    spark = rows.sparkSession
    with publishing(
        spark, path, replace=paths.contains_parquet(spark, path)
    ) as staging_path:
        rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchTable:
    """A DataFrame materialized in a temporary directory on shared storage.

    As a context manager, it yields the DataFrame and deletes the directory on exit, so any derived
    results must be written within the ``with`` block.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        scratch_dir, self._remove = paths.make_temp_dir(spark, ensure_shared_dir(spark))
        self.rows = write_table(rows, paths.join(scratch_dir, "rows"))

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self._remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that later passes can prune and count cheaply."""
    return ScratchTable(rows).rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving the partitioning and the order within partitions."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_unused_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection, since Spark only cleans up unreferenced shuffles after a GC."""
    gc.collect()
    spark._jvm.System.gc()
