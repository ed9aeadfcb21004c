"""Schema validation, data leakage and feature drift checks for stored online messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from foldwise.functions.json_objects import VALUE_KINDS, value_kinds
from foldwise.functions.numbers import is_finite
from foldwise.operators.joins import LookupTable, force_shuffle_join
from foldwise.operators.splits import require_disjoint
from foldwise.parallel import repartition_small_scan
from foldwise.schema import FEATURES
from foldwise.sources.messages import (
    decode_messages,
    valid_messages,
    with_respondent_id,
)
from foldwise.sources.tables import create_literal_df, read_table
from foldwise.workspace import materialize


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "survey_messages"), "message_id"
    )


def _read_offline_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_rows").select("id")


def parse_survey_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into typed records with a ``status`` of 'ok', 'incomplete' or 'malformed'."""
    status = (
        when(col("reason").isNull(), "ok")
        .when(col("reason") == "bad_field", "incomplete")
        .otherwise("malformed")
    )
    decoded = decode_messages(_read_messages(spark, data_dir), FEATURES)
    return decoded.select("message_id", status.alias("status"), "id", *FEATURES)


def audit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, quoted and invalid values per schema field in well-formed messages."""
    field_names = [*FEATURES, "id"]
    counts = (
        _read_messages(spark, data_dir)
        .select(
            posexplode(value_kinds(col("payload"), field_names)).alias("place", "kind")
        )
        .groupBy("place")
        .pivot("kind", list(VALUE_KINDS))
        .count()
    )
    fields = create_literal_df(
        spark, enumerate(field_names), "place INT, field_name STRING"
    )
    return fields.join(counts, "place", "left").drop("place").fillna(0)


def check_leakage(
    spark: SparkSession, data_dir: str, fail_on_leak: bool = False
) -> DataFrame:
    """Return respondents in both the offline and online sets. Such overlap inflates model metrics.

    If ``fail_on_leak`` is set, any overlap raises ``DataLeakageError``.
    """
    offline = _read_offline_ids(spark, data_dir)
    online = (
        with_respondent_id(_read_messages(spark, data_dir))
        .groupBy("id")
        .agg(
            count("*").alias("messages"), F.min("message_id").alias("first_message_id")
        )
    )
    if fail_on_leak:
        require_disjoint(online, offline, "id")
    return online.join(force_shuffle_join(offline), "id")


def unseen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose respondent ID is null or absent from the offline set."""
    ids = with_respondent_id(_read_messages(spark, data_dir)).select("message_id", "id")
    offline_lookup = LookupTable(_read_offline_ids(spark, data_dir), "id")
    return offline_lookup.join(materialize(ids), "left_anti").select(*ids.columns)


def _feature_moments(rows: DataFrame, side: str) -> DataFrame:
    return (
        rows.select(posexplode(array(*FEATURES)).alias("place", "value"))
        .filter(is_finite("value"))
        .groupBy("place")
        .agg(
            count("*").alias(f"{side}_count"),
            avg("value").alias(f"{side}_mean"),
            stddev_pop("value").alias(f"{side}_sd"),
        )
    )


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift as online mean minus offline mean, in offline standard deviations."""
    offline = read_table(spark, data_dir, "survey_rows")
    online = valid_messages(decode_messages(_read_messages(spark, data_dir), FEATURES))
    mean_shift = try_divide(col("online_mean") - col("offline_mean"), "offline_sd")
    return (
        create_literal_df(spark, enumerate(FEATURES), "place INT, feature STRING")
        .join(_feature_moments(offline, "offline"), "place", "left")
        .join(_feature_moments(online, "online"), "place", "left")
        .fillna({"offline_count": 0, "online_count": 0})
        .select(
            "feature",
            "offline_count",
            "online_count",
            "offline_mean",
            "online_mean",
            "offline_sd",
            "online_sd",
            mean_shift.alias("mean_shift"),
        )
    )
