"""Convert raw survey files into numeric offline and online datasets with sequential ids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, posexplode, trim, when

from foldwise import paths
from foldwise.errors import InvalidHeaderError
from foldwise.functions.columns import quoted
from foldwise.functions.draws import portable_hash
from foldwise.functions.numbers import decimal_value, finite_or_null, total
from foldwise.learning.examples import CLASSES
from foldwise.operators.ordering import GlobalOrder
from foldwise.operators.splits import (
    in_stratified_sample,
    assign_random_fold,
    assign_random_split,
    require_disjoint,
    stratum_fraction,
)
from foldwise.parallel import map_concurrently, repartition_small_scan
from foldwise.schema import ANSWERS, TARGET
from foldwise.sources.csv_files import (
    DELIMITER,
    CsvRecords,
    read_numeric_csv,
    write_csv,
)
from foldwise.sources.tables import read_table, table_path
from foldwise.workspace import materialize, output_path

# Fraction of each target class sampled into the offline split. The rest forms the online split.
OFFLINE_SHARE = 0.8
OFFLINE_FRACTIONS = dict.fromkeys(CLASSES, OFFLINE_SHARE)


@dataclass(frozen=True)
class SplitOutputDirs:
    """CSV output directories for the offline and online splits, read by downstream jobs."""

    offline_dir: str
    online_dir: str
    delimiter: str = DELIMITER

    @property
    def _folders(self) -> dict[str, str]:
        return {"offline": self.offline_dir, "online": self.online_dir}

    def require_absent(self, spark: SparkSession) -> None:
        """Fail fast if either output directory already exists."""
        paths.require_absent(spark, *self._folders.values())

    def write(self, rows: DataFrame) -> None:
        """Write each row to the directory for its ``side``. Fail if an id is in both splits."""
        splits = {
            split: rows.filter(col("side") == split).drop("side")
            for split in self._folders
        }
        require_disjoint(*splits.values(), "id")

        def write_split(split: str) -> None:
            write_csv(splits[split], self._folders[split], self.delimiter)

        map_concurrently(rows.sparkSession, write_split, splits)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and union both splits, adding the split name as ``side``."""
        offline_df, online_df = (
            read_numeric_csv(spark, path, self.delimiter).withColumn("side", lit(split))
            for split, path in self._folders.items()
        )
        return offline_df.unionByName(online_df)


def _read_delivered_records(spark: SparkSession, data_dir: str) -> CsvRecords:
    records = CsvRecords.read(
        spark, table_path(data_dir, "survey_lines"), declared=ANSWERS
    )
    return replace(records, lines=repartition_small_scan(records.lines, "line_id"))


def _assign_stratified_split(
    target: str, seed: int, fractions: Mapping[float, float] = OFFLINE_FRACTIONS
) -> Column:
    is_offline = in_stratified_sample("id", target, fractions, seed)
    return when(is_offline, "offline").otherwise("online").alias("side")


def read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw survey records and cast the answers to numbers. Invalid fields become null."""
    return _read_delivered_records(spark, data_dir).as_numbers()


def audit_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric values, blanks and cast failures per file and answer column.

    Fields are pre-aggregated by raw value to avoid casting the same string repeatedly.
    """
    records = _read_delivered_records(spark, data_dir)
    text = col("text")
    value = col("value")
    count = col("count")
    return (
        records.lines.select(
            "file_name", posexplode(records.fields()).alias("place", "text")
        )
        .groupBy("file_name", "place", "text")
        .count()
        .withColumn("value", finite_or_null(decimal_value(trim(text))))
        .groupBy("file_name", "place")
        .agg(
            F.sum(count).alias("records"),
            total(when(value.isNotNull(), count)).alias("numbers"),
            total(when(text.isNull() | (trim(text) == ""), count)).alias("blanks"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .select(
            "file_name",
            get(lit(list(records.columns)), "place").alias("answer"),
            "records",
            "numbers",
            "blanks",
            (col("records") - col("numbers") - col("blanks")).alias("failures"),
            "min_value",
            "max_value",
        )
    )


def prepare_datasets(
    spark: SparkSession,
    input_path: str,
    offline_dir: str,
    online_dir: str,
    target: str = TARGET,
    columns: Sequence[str] | None = None,
    seed: int = 0,
    fractions: Mapping[float, float] = OFFLINE_FRACTIONS,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Cast raw CSV records to numbers, assign ids from 0, and write two disjoint splits as CSV.

    The offline split gets the given fraction of each target class. Column names come from the
    header unless ``columns`` is set. ``delimiter`` applies to the input and both outputs, which
    must not already exist. Returns every record with its ``id``, ``line_id`` and ``side``.
    """
    output_dirs = SplitOutputDirs(offline_dir, online_dir, delimiter)
    output_dirs.require_absent(spark)
    records = CsvRecords.read(spark, input_path, columns, delimiter)
    if target not in records.columns or {"id", "side"} & {
        *map(str.lower, records.columns)
    }:
        raise InvalidHeaderError(
            f"the columns must include {target!r}, and neither 'id' nor 'side'"
        )
    answer_cols = [quoted(name) for name in records.columns]
    indexed_df = GlobalOrder(records.lines.drop("file_name"), ["line_id"]).numbered(
        "id", first=0
    )
    numeric_df = replace(records, lines=indexed_df).as_numbers()
    split_col = _assign_stratified_split(target, seed, fractions)
    prepared_df = materialize(
        numeric_df.select("id", "line_id", split_col, *answer_cols)
    )
    output_dirs.write(prepared_df.select(*answer_cols, "id", "side"))
    return prepared_df


def balancing_fractions(rows: DataFrame, target: str = TARGET) -> dict[float, float]:
    """Compute the fractions that downsample each class to 80% of the minority class size."""
    counts = rows.agg(
        *(count_if(col(quoted(target)) == label) for label in CLASSES)
    ).first()
    sample_size = OFFLINE_SHARE * min(counts)
    return {
        label: sample_size / count if count else 0.0
        for label, count in zip(CLASSES, counts)
    }


def write_balanced_split(
    rows: DataFrame,
    output_dirs: SplitOutputDirs,
    target: str = TARGET,
    seed: int = 0,
    fractions: Mapping[float, float] | None = None,
) -> DataFrame:
    """Write a class-balanced offline split, and the remaining rows as the online split.

    Pass per-class ``fractions`` to override the balancing fractions. Returns the rows read back
    from the output, with their ``side`` and ``fraction``.
    """
    output_dirs.require_absent(rows.sparkSession)
    fractions = balancing_fractions(rows, target) if fractions is None else fractions
    output_dirs.write(
        rows.select("*", _assign_stratified_split(target, seed, fractions))
    )
    answer_cols = [quoted(name) for name in rows.columns if name != "id"]
    fraction = stratum_fraction(target, fractions).alias("fraction")
    return output_dirs.read(rows.sparkSession).select(
        "id", "side", fraction, *answer_cols
    )


def export_balanced_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``survey_rows`` as semicolon-delimited splits; see :func:`write_balanced_split`."""
    split_paths = (
        output_path(spark, output_dir, split) for split in ("offline", "online")
    )
    return write_balanced_split(
        read_table(spark, data_dir, "survey_rows"), SplitOutputDirs(*split_paths, ";")
    )


def prepare_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ``survey_lines`` into ``offline`` and ``online``; see :func:`prepare_datasets`."""
    return prepare_datasets(
        spark,
        table_path(data_dir, "survey_lines"),
        output_path(spark, output_dir, "offline"),
        output_path(spark, output_dir, "online"),
        columns=ANSWERS,
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``survey_rows`` as CSV to ``offline`` and read it back as a downstream job would."""
    offline_dir = output_path(spark, output_dir, "offline")
    write_csv(read_table(spark, data_dir, "survey_rows"), offline_dir)
    return read_numeric_csv(spark, offline_dir)


def reproducible_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the stratified split with ``draw``, a hash of id and seed any engine can reproduce."""
    return read_table(spark, data_dir, "survey_rows").select(
        "id",
        TARGET,
        portable_hash("id", seed).alias("draw"),
        _assign_stratified_split(TARGET, seed),
    )


def validation_folds(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the same train/test split and five training folds that the tuning jobs use."""
    return (
        read_table(spark, data_dir, "survey_rows")
        .select("id", TARGET, assign_random_split("id", seed=seed).alias("side"))
        .withColumn(
            "fold", when(col("side") == "train", assign_random_fold("id", seed=seed))
        )
    )
