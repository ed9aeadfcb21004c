"""Validate, clean, index and export the ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    trim,
    trunc,
    when,
    xxhash64,
)

from foldwise.functions.numbers import total
from foldwise.learning.factors import ENTITY_TYPES, explode_by_entity
from foldwise.operators.dictionaries import ascending_index, frequency_index
from foldwise.operators.joins import LookupTable
from foldwise.operators.ordering import GlobalOrder
from foldwise.operators.sketches import merge_bucket
from foldwise.parallel import map_concurrently
from foldwise.sources.ratings import (
    FIELDS,
    FILE_ORDER,
    format_rating_line,
    write_rating_files,
)
from foldwise.sources.tables import create_literal_df, read_table
from foldwise.workspace import checkpoint, materialize, output_path, write_table

RATING_RANGE = (1, 5)
MIN_RATINGS_PER_USER = 20
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

_SECONDS_PER_DAY = 86_400
_END_OF_YEAR_9999 = 253_402_300_799


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of exact dataset sizes and data quality violation counts (0 for clean data).

    Ratings are scanned once, aggregated by user-movie pair, then rolled up by user and by movie.
    """
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in FIELDS))
    pair_counts = (
        read_table(spark, data_dir, "ratings")
        .groupBy("user_id", "movie_id")
        .agg(
            count("*").alias("rows"),
            count_if(~is_complete).alias("incomplete"),
            count_if(~col("rating").between(*RATING_RANGE)).alias("off_scale"),
        )
    )
    entity_counts = (
        explode_by_entity(pair_counts)
        .groupBy("kind", "entity_id")
        .agg(
            count("movie_id").alias("pairs"),
            *(F.sum(name).alias(name) for name in ("rows", "incomplete", "off_scale")),
        )
    )
    viewers = read_table(spark, data_dir, "viewers").select(lit("user"), "user_id")
    movies = read_table(spark, data_dir, "movies").select(lit("movie"), "movie_id")
    known_entities = (
        viewers.union(movies).toDF("kind", "entity_id").withColumn("listed", lit(True))
    )

    is_user_rollup = col("kind") == "user"
    has_id = col("entity_id").isNotNull()
    is_user = is_user_rollup & has_id
    is_movie = ~is_user_rollup & has_id
    is_unknown = col("listed").isNull()
    return entity_counts.join(known_entities, ["kind", "entity_id"], "left").agg(
        total(when(is_user_rollup, col("rows"))).alias("total_rows"),
        count_if(is_user).alias("user_count"),
        count_if(is_movie).alias("movie_count"),
        total(when(is_user, col("pairs"))).alias("pair_count"),
        total(when(is_user_rollup, col("incomplete"))).alias("incomplete_rows"),
        total(when(is_user_rollup, col("off_scale"))).alias("off_scale_rows"),
        count_if(is_user & (col("rows") < MIN_RATINGS_PER_USER)).alias("light_users"),
        count_if(is_user & is_unknown).alias("unknown_users"),
        count_if(is_movie & is_unknown).alias("unknown_movies"),
    )


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, movie and pair counts per UTC month and overall, in one pass."""
    unix_time = col("unix_time")
    day = date_from_unix_date(floor(unix_time / _SECONDS_PER_DAY).cast("int"))
    month = when(unix_time.between(0, _END_OF_YEAR_9999), trunc(day, "month"))
    sketch_keys = {
        "user_estimate": col("user_id"),
        "movie_estimate": col("movie_id"),
        "pair_estimate": xxhash64("user_id", "movie_id"),
    }
    period = coalesce(substring(col("month").cast("string"), 1, 7), lit("unknown"))
    sketches = (
        read_table(spark, data_dir, "ratings")
        .filter("user_id IS NOT NULL AND movie_id IS NOT NULL")
        .select(
            "user_id", "movie_id", month.alias("month"), merge_bucket().alias("lane")
        )
        .groupBy("month", "lane")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
        .select(
            explode(array(period, lit("all"))).alias("period"),
            "row_count",
            *sketch_keys,
        )
    )
    zero_count_df = create_literal_df(
        spark, [("all", 0)], "period STRING, row_count BIGINT"
    )
    estimates = [
        coalesce(hll_sketch_estimate(hll_union_agg(name)), lit(0)).alias(name)
        for name in sketch_keys
    ]
    return (
        sketches.unionByName(zero_count_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def clean_ratings(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Keep in-range ratings from users with complete demographics and at least 20 rated movies."""
    valid_ratings = ratings.select("seq_no", *FIELDS).filter(
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").between(*RATING_RANGE)
    )
    complete_profiles = viewers.filter(col("age").isNotNull())
    for name in ("gender", "occupation", "zip_code"):
        complete_profiles = complete_profiles.filter(trim(name) != "")
    eligible_users = (
        valid_ratings.groupBy("user_id")
        .agg(count_distinct("movie_id").alias("movies"))
        .filter(col("movies") >= MIN_RATINGS_PER_USER)
        .join(complete_profiles, "user_id")
        .select("user_id")
    )
    return (
        LookupTable(materialize(eligible_users), "user_id")
        .join(valid_ratings, "left_semi")
        .select(*valid_ratings.columns)
    )


def clean_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ``cleaned`` training dataset; see :func:`clean_ratings`."""
    ratings, viewers = (
        read_table(spark, data_dir, name) for name in ("ratings", "viewers")
    )
    return write_table(
        clean_ratings(ratings, viewers), output_path(spark, output_dir, "cleaned")
    )


def assign_contiguous_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating a contiguous, zero-based ``row_id`` in arrival order."""
    order = GlobalOrder(read_table(spark, data_dir, "ratings"), ["seq_no"])
    return order.numbered("row_id", first=0).select("seq_no", "row_id", *FIELDS)


def assign_dense_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reindex users and movies from 1 and write the ``user_ids`` and ``movie_ids`` mappings."""
    ratings = read_table(spark, data_dir, "ratings").select(
        "seq_no", "user_id", "movie_id"
    )

    def write_id_mapping(entity_type: str) -> LookupTable:
        index_df = ascending_index(ratings, f"{entity_type}_id", f"{entity_type}_index")
        mapping_df = write_table(
            index_df, output_path(spark, output_dir, f"{entity_type}_ids")
        )
        return LookupTable(mapping_df, f"{entity_type}_id")

    user_lookup, movie_lookup = map_concurrently(spark, write_id_mapping, ENTITY_TYPES)
    indexed_df = movie_lookup.join(user_lookup.join(ratings, "left"), "left")
    return indexed_df.select(*ratings.columns, "user_index", "movie_index")


def encode_occupations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode occupations by descending frequency and write the mapping to ``dictionary``."""
    viewers = read_table(spark, data_dir, "viewers").select("user_id", "occupation")
    mapping_df = write_table(
        frequency_index(viewers, "occupation"),
        output_path(spark, output_dir, "dictionary"),
    )
    encoded_df = LookupTable(mapping_df.drop("row_count"), "occupation").join(
        viewers, "left"
    )
    return encoded_df.select(*viewers.columns, "label_index")


def export_sorted_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ratings as text ``sorted`` by user and movie; return each row's position and line."""
    order = GlobalOrder(read_table(spark, data_dir, "ratings"), FILE_ORDER)
    sorted_df = checkpoint(order.numbered("sort_pos"))
    write_rating_files(sorted_df, output_path(spark, output_dir, "sorted"))
    return sorted_df.select(
        "seq_no", "sort_pos", format_rating_line().alias("line_text")
    )


def position_slices(
    spark: SparkSession,
    data_dir: str,
    head: int = 20_000,
    block: int = 20_000,
    block_end: int = 40_000,
    tail: int = 60_000,
) -> DataFrame:
    """Select three row ranges from the rating log, sorting only the parts that contain them.

    The slices are the first ``head`` rows, the last ``block`` of the first ``block_end`` rows, and
    the last ``tail`` rows. They can overlap on small inputs.
    """
    ratings = read_table(spark, data_dir, "ratings").select(
        "seq_no", "user_id", "movie_id"
    )
    order = GlobalOrder(ratings, ["seq_no"])
    block_end = min(block_end, order.row_count)
    ranges = {
        "head": (1, head),
        "block": (block_end - block + 1, block_end),
        "tail": (order.row_count - tail + 1, order.row_count),
    }
    slice_names = array(
        [when(col("row_pos").between(*bounds), name) for name, bounds in ranges.items()]
    )
    return (
        order.at_positions("row_pos", list(ranges.values()))
        .select(
            explode(slice_names).alias("slice_name"),
            "seq_no",
            "row_pos",
            "user_id",
            "movie_id",
        )
        .dropna(subset="slice_name")
    )
