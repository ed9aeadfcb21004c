"""Append-only log of recommender training runs, grouped by experiment."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import NAMESPACE_OID, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from foldwise import paths
from foldwise.learning.factors import FactorSettings
from foldwise.sources.tables import create_literal_df
from foldwise.workspace import publishing

DEFAULT_EXPERIMENT = "default"

_START_FIELDS = {
    "experiment_name": "STRING",
    "experiment_id": "STRING",
    "run_id": "STRING",
    "run_name": "STRING",
    "started_at": "TIMESTAMP",
    "factor_rank": "INT",
    "seed": "BIGINT",
    "iterations": "INT",
    "regularization": "DOUBLE",
}
_END_FIELDS = {
    "ended_at": "TIMESTAMP",
    "usable_rows": "BIGINT",
    "test_rows": "BIGINT",
    "scored_rows": "BIGINT",
    "rmse": "DOUBLE",
}
_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in (_START_FIELDS | _END_FIELDS).items()
)


@dataclass(frozen=True)
class Run:
    """A training run whose start event has been logged."""

    log: "RunLog"
    start: Mapping[str, object]

    def finish(
        self, usable_rows: int, test_rows: int, scored_rows: int, rmse: float | None
    ) -> None:
        """Log the run's end time, row counts and RMSE."""
        end_fields = zip(
            _END_FIELDS, (datetime.now(UTC), usable_rows, test_rows, scored_rows, rmse)
        )
        self.log.append("end", {**self.start, **dict(end_fields)})


class RunLog:
    """Run log stored in ``folder``, by default in the Spark warehouse so it outlives applications.

    Each experiment is a subdirectory and each record is a separate, immutable table,
    so any number of concurrent jobs can share a log.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        self.folder = folder or paths.join(warehouse_dir, "foldwise-runs")

    def append(self, event: str, record: Mapping[str, object]) -> None:
        """Append one run event to the log."""
        name = f"{record['run_id']}-{event}"
        record_df = create_literal_df(
            self._spark, [[*map(record.get, _START_FIELDS | _END_FIELDS)]], _SCHEMA
        )
        path = paths.join(self.folder, record["experiment_id"], name)
        with publishing(self._spark, path) as staging_path:
            record_df.write.parquet(staging_path)

    def start(self, experiment: str, run_name: str, settings: FactorSettings) -> Run:
        """Log a new run's name and parameters, creating the experiment if it does not exist."""
        identifiers = (
            experiment,
            uuid5(NAMESPACE_OID, experiment).hex,
            uuid4().hex,
            run_name,
        )
        parameters = (
            settings.rank,
            settings.seed,
            settings.iterations,
            settings.regularization,
        )
        start_record = dict(
            zip(_START_FIELDS, (*identifiers, datetime.now(UTC), *parameters))
        )
        self.append("start", start_record)
        return Run(self, start_record)

    def read(self) -> DataFrame:
        """Return one row per run, with ``run_no`` starting at 1 within each experiment.

        Unfinished runs have a null end time and null metrics.
        """
        records = create_literal_df(self._spark, [], _SCHEMA)
        if paths.exists(self._spark, self.folder):
            reader = self._spark.read.schema(_SCHEMA).option(
                "recursiveFileLookup", True
            )
            records = reader.parquet(self.folder)
        runs = records.groupBy(*_START_FIELDS).agg(
            *(F.max(name).alias(name) for name in _END_FIELDS)
        )
        experiment_window = Window.partitionBy("experiment_id").orderBy(
            "started_at", "run_id"
        )
        return runs.withColumn("run_no", row_number().over(experiment_window))
