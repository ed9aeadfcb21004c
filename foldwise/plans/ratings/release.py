"""Publish the rating history as a self-contained dataset of text files.

A release has the following subdirectories. Users and movies get consecutive IDs starting at 1.

=============== ==========================================================================
``ratings``     user, movie, rating and Unix time, tab-separated, in random order
``users``       id|age|gender|occupation|zip code
``movies``      id|title|release date|video release date|url, and a 0/1 flag per genre
``genres``      name|0-based index into a movie's genre flags
``occupations`` one per line
``counts``      count|users, movies or ratings
=============== ==========================================================================
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, get, split, struct, when

from foldwise import paths
from foldwise.functions.columns import constant_array
from foldwise.functions.draws import uniform_hash
from foldwise.learning.factors import ENTITY_TYPES
from foldwise.operators.dictionaries import ascending_index
from foldwise.operators.joins import LookupTable
from foldwise.parallel import map_concurrently, run_concurrently
from foldwise.plans.ratings.dataset import RATING_RANGE, clean_ratings
from foldwise.sources.lines import read_lines
from foldwise.sources.pipe_files import read_pipe_files, write_pipe_files
from foldwise.sources.ratings import FIELD_TYPES, write_rating_files
from foldwise.sources.tables import create_literal_df, read_table
from foldwise.workspace import materialize, output_path, publishing

DEMOGRAPHIC_TYPES = {
    "age": "int",
    "gender": "string",
    "occupation": "string",
    "zip_code": "string",
}
MOVIE_TEXT_TYPES = dict.fromkeys(
    ("title", "release_date", "video_release_date", "url"), "string"
)


def _latest_valid_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the latest in-range rating per user and movie, for movies present in ``movies``."""
    known_movies = LookupTable(movies.select("movie_id"), "movie_id")
    valid = known_movies.join(
        ratings.filter(col("rating").between(*RATING_RANGE)), "left_semi"
    )
    latest_rating = F.max(struct("unix_time", "seq_no", "rating")).alias("newest")
    deduplicated = valid.groupBy("user_id", "movie_id").agg(latest_rating)
    return deduplicated.select("user_id", "movie_id", "newest.*")


def write_release(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    genres: DataFrame,
    release_dir: str,
    seed: int = 0,
) -> None:
    """Write a new release of users with complete demographics and 20+ deduplicated ratings."""
    spark = ratings.sparkSession
    paths.require_absent(spark, release_dir)
    cleaned = materialize(
        clean_ratings(materialize(_latest_valid_ratings(ratings, movies)), viewers)
    )
    user_id_map, movie_id_map = map_concurrently(
        spark,
        lambda entity: materialize(ascending_index(cleaned, f"{entity}_id", "number")),
        ENTITY_TYPES,
    )
    reindexed = cleaned
    for entity, id_map in zip(ENTITY_TYPES, (user_id_map, movie_id_map)):
        joined = LookupTable(id_map, f"{entity}_id").join(reindexed)
        reindexed = joined.drop(f"{entity}_id").withColumnRenamed(
            "number", f"{entity}_id"
        )
    shuffled = reindexed.orderBy(uniform_hash("seq_no", seed, "line"), "seq_no")

    # Each genre becomes a flag column in the movies file.
    genre_rows = sorted(genres.select("flag_index", "genre_name").collect())
    genre_indices = expr(
        "transform(genre_flags, (flag, place) -> if(flag = 1, place, NULL))"
    )
    flags = [
        when(array_contains(genre_indices, index), 1).otherwise(0)
        for index, _ in genre_rows
    ]
    genre_positions = [
        (name, position) for position, (_, name) in enumerate(genre_rows)
    ]
    sizes = run_concurrently(
        spark, user_id_map.count, movie_id_map.count, cleaned.count
    )
    counts = zip(sizes, ("users", "movies", "ratings"))
    indexed_users = user_id_map.join(viewers, "user_id")
    indexed_movies = movie_id_map.join(movies, "movie_id")
    tables = {
        "users": indexed_users.orderBy("number").select("number", *DEMOGRAPHIC_TYPES),
        "movies": indexed_movies.orderBy("number").select(
            "number", *MOVIE_TEXT_TYPES, *flags
        ),
        "genres": create_literal_df(
            spark, genre_positions, "name STRING, place INT"
        ).coalesce(1),
        "occupations": indexed_users.select("occupation")
        .distinct()
        .orderBy("occupation"),
        "counts": create_literal_df(
            spark, counts, "number BIGINT, name STRING"
        ).coalesce(1),
    }
    with publishing(spark, release_dir) as staging_dir:
        run_concurrently(
            spark,
            partial(write_rating_files, shuffled, paths.join(staging_dir, "ratings")),
            *(
                partial(write_pipe_files, tables[name], paths.join(staging_dir, name))
                for name in tables
            ),
        )


def read_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """Read a release as one row per rating, with ``line_no``, demographics and movie metadata."""

    def read_release_table(name: str, column_types: dict[str, str]) -> DataFrame:
        return read_pipe_files(spark, paths.join(release_dir, name), column_types)

    genres = (
        read_release_table("genres", {"name": "string", "place": "int"})
        .orderBy("place")
        .collect()
    )
    genre_names = F.filter(
        constant_array([genre.name for genre in genres], "STRING"),
        lambda _, index: get("rest", index) == "1",
    )
    users = read_release_table(
        "users", {"user_no": "bigint", **DEMOGRAPHIC_TYPES}
    ).drop("rest")
    movies = read_release_table(
        "movies", {"movie_no": "bigint", **MOVIE_TEXT_TYPES}
    ).select("movie_no", "title", "release_date", genre_names.alias("genre_names"))
    fields = split("line_text", "\t")
    typed_fields = [
        fields[i].try_cast(dtype) for i, dtype in enumerate(FIELD_TYPES.values())
    ]
    lines = read_lines(spark, paths.join(release_dir, "ratings"))
    ratings = lines.select(*typed_fields[:2], "line_id", *typed_fields[2:]).toDF(
        "user_no", "movie_no", "line_no", "rating", "unix_time"
    )
    joined = LookupTable(movies, "movie_no").join(
        LookupTable(users, "user_no").join(ratings)
    )
    return joined.select(*ratings.columns, *DEMOGRAPHIC_TYPES, *movies.columns[1:])


def publish_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored tables as the ``release`` dataset, then read it back and return it."""
    release_dir = output_path(spark, output_dir, "release")
    tables = map(
        partial(read_table, spark, data_dir), ("ratings", "viewers", "movies", "genres")
    )
    write_release(*tables, release_dir)
    return read_release(spark, release_dir)
