"""Non-negative matrix factorization of ratings, supporting 64-bit ids and heavily skewed data.

Uses alternating least squares (ALS). Ratings are range-partitioned by user into blocks of bounded
size, so a hot id can span several blocks. Each block computes partial normal equations for its ids.
The partial sums are aggregated per id and solved once, so every factor vector is the exact solution
regardless of how many blocks its ratings span.

If the movies are small enough to broadcast, neither ratings nor user factors are shuffled between
iterations: each task solves its users and emits one partial sum per movie. For larger catalogs, a
second copy of the ratings is partitioned by movie, and factors are shuffled only to the blocks that
need them.
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from foldwise import paths
from foldwise.functions.columns import evaluate_once
from foldwise.functions.draws import uniform_hash
from foldwise.learning import least_squares
from foldwise.operators import joins
from foldwise.operators.joins import LookupTable
from foldwise.operators.ordering import KeyRanges
from foldwise.parallel import (
    round_up_to_core_multiple,
    map_concurrently,
    run_concurrently,
    task_count,
)
from foldwise.sources.tables import create_literal_df
from foldwise.workspace import checkpoint, materialize, publishing

RATINGS_PER_BLOCK = (50_000, 500_000)
# Each task emits one partial sum per movie, regardless of how many blocks it processes.
BLOCKS_PER_TASK = (1, 25)
SENDERS_PER_SOLVING_TASK = (4, 4)
# Checkpoint factors to shared storage at this interval to limit recomputation after executor loss.
ITERATIONS_PER_CHECKPOINT = 3
ENTITY_TYPES = ("user", "movie")


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. Regularization is applied per rating."""

    iterations: int = 21
    regularization: float = 0.1
    rank: int = 10
    seed: int = 0


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user, movie or rating. Duplicates and out-of-range ratings are kept."""
    return ratings.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )


def explode_by_entity(ratings: DataFrame) -> DataFrame:
    """Emit each row once per ``kind`` ('user', 'movie'), with the matching id as ``entity_id``."""
    return ratings.selectExpr(
        "*", "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, entity_id)"
    )


def _factor_schema(kind: str) -> str:
    return f"{kind}_id BIGINT, factors ARRAY<FLOAT>"


@dataclass(frozen=True)
class FactorModel:
    """A fitted model holding the ``factors`` for each ``user_id`` and ``movie_id``."""

    users: DataFrame
    movies: DataFrame

    @cached_property
    def rank(self) -> int:
        """The number of latent factors, or 0 for an empty model."""
        movie = self.movies.first()
        return len(movie.factors) if movie else 0

    @cached_property
    def _lookups(self) -> list[LookupTable]:
        return run_concurrently(
            self.users.sparkSession,
            lambda: LookupTable(
                self.users.withColumnRenamed("factors", "_user"), "user_id"
            ),
            lambda: LookupTable(
                self.movies.withColumnRenamed("factors", "_movie"), "movie_id"
            ),
        )

    def dot(self, left: str, right: str) -> Column:
        """Return the dot product of two factor columns in double precision."""
        terms = (f"double({left}[{i}]) * {right}[{i}]" for i in range(self.rank))
        return expr(" + ".join(["0D", *terms]))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, the unclipped dot product. Pairs with an unknown id are dropped."""
        user_lookup, movie_lookup = self._lookups
        prediction = evaluate_once(self.dot("_user", "_movie").cast("float")).alias(
            "prediction"
        )
        return movie_lookup.join(user_lookup.join(pairs)).select(
            *pairs.columns, prediction
        )

    def save(self, model_dir: str, replace: bool = False) -> "FactorModel":
        """Write both factor tables and return the reloaded model.

        An existing model is overwritten only if ``replace`` is set.
        """
        spark = self.users.sparkSession
        model_exists = paths.exists(spark, paths.join(model_dir, "user_factors"))
        with publishing(spark, model_dir, replace and model_exists) as staging_dir:
            run_concurrently(
                spark,
                partial(
                    self.users.write.parquet, paths.join(staging_dir, "user_factors")
                ),
                partial(
                    self.movies.write.parquet, paths.join(staging_dir, "movie_factors")
                ),
            )
        return FactorModel.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FactorModel":
        """Load a saved model."""

        def read_factors(kind: str) -> DataFrame:
            path = paths.join(model_dir, f"{kind}_factors")
            return spark.read.schema(_factor_schema(kind)).parquet(path)

        return cls(*map(read_factors, ENTITY_TYPES))


def count_ratings_by_entity(ratings: DataFrame) -> DataFrame:
    """Return the ``rating_count`` for each ``kind`` and ``entity_id``."""
    user_counts, movie_counts = (
        ratings.groupBy(f"{kind}_id").count().select(lit(kind), "*")
        for kind in ENTITY_TYPES
    )
    return user_counts.union(movie_counts).toDF("kind", "entity_id", "rating_count")


class _BlockBoundaries:
    """Range boundaries that partition the ratings, sorted by ``kind``, into blocks."""

    def __init__(self, ratings: DataFrame, size: int, kind: str):
        self.kind, [self.other] = kind, set(ENTITY_TYPES) - {kind}
        keys = ratings.select(f"{kind}_id", f"{self.other}_id", "seq_no")
        self.ranges = KeyRanges(
            keys, size, task_count(keys.sparkSession, size, RATINGS_PER_BLOCK)
        )
        self.split_an_id = self.ranges.keep_small_groups_whole()

    def place(self, ratings: DataFrame) -> DataFrame:
        """Add ``user_block`` or ``movie_block``."""
        return self.ranges.assign(ratings, f"{self.kind}_block")


class _Side:
    """The user or movie side of ALS: ratings packed by ``user_block`` or ``movie_block``."""

    def __init__(
        self,
        blocked_ratings: DataFrame,
        cuts: _BlockBoundaries,
        has_folds: bool = False,
    ):
        self.cuts = cuts
        key_cols = [
            f"{kind}_{name}"
            for kind in (cuts.kind, cuts.other)
            for name in ("block", "id")
        ]
        value_cols = ["rating", "fold"] if has_folds else ["rating"]
        rows = blocked_ratings.select(*key_cols, *value_cols).toDF(
            "block", "id", "reader", "partner", *value_cols
        )
        # Collect into lists, since sending rows to Python individually costs far more than packing.
        list_aggs = (collect_list(name).alias(name) for name in rows.columns[1:])
        aggregated = self._by_block(rows).agg(*list_aggs)
        self.blocks = checkpoint(
            aggregated.mapInArrow(
                least_squares.pack_partition, least_squares.PACKED_BLOCK_SCHEMA
            )
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.cuts.ranges.count, "block")

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return self._dealt(rows).groupBy("block")

    def without(self, fold: int) -> "_Side":
        """Return a copy that excludes one fold's ratings, without a shuffle."""
        filtered_side = copy(self)
        drop_fold = partial(least_squares.without_fold, fold=fold)
        filtered_side.blocks = checkpoint(
            self.blocks.mapInArrow(drop_fold, least_squares.PACKED_BLOCK_SCHEMA)
        )
        return filtered_side

    def partners(self) -> DataFrame:
        """Return a row for each ``block`` and each opposite-side ``id`` whose factors it needs."""
        # The alias creates a new attribute, which avoids an ambiguous self-join reference later.
        return self.blocks.selectExpr("block AS block", "explode(partners) AS id")

    def solve(
        self, partner_factors: DataFrame, solver: least_squares.NormalEquationSolver
    ) -> DataFrame:
        """Solve for this side's factors, given :meth:`partners` joined with their ``factors``."""
        has_split_ids = self.cuts.split_an_id
        cogrouped = self._by_block(self.blocks).cogroup(self._by_block(partner_factors))
        solutions = cogrouped.applyInArrow(
            lambda block, partners: solver.solve_block(block, partners, has_split_ids),
            least_squares.SOLUTIONS_SCHEMA,
        )
        if not has_split_ids:
            return solutions
        by_id = solutions.repartition(
            self.cuts.ranges.count, "id"
        ).sortWithinPartitions("id")
        return by_id.mapInArrow(solver.solve_ends, least_squares.SOLUTIONS_SCHEMA)


def _replicate_to_blocks(solutions: DataFrame) -> DataFrame:
    return solutions.selectExpr("explode(readers) AS block", "id", "factors")


def _select_factors(solutions: DataFrame, kind: str) -> DataFrame:
    return solutions.select(col("id").alias(f"{kind}_id"), "factors")


def _init_factors(settings: FactorSettings, user_id: Column | str) -> Column:
    """Generate random initial factors, varied enough that every latent dimension gets used."""
    samples = (
        uniform_hash(user_id, settings.seed, f"factor {i}")
        for i in range(settings.rank)
    )
    return array(*(sample**4 for sample in samples)).cast("array<float>")


def _build_solver(settings: FactorSettings) -> least_squares.NormalEquationSolver:
    return least_squares.NormalEquationSolver(settings.rank, settings.regularization)


def _build_user_side(
    ratings: DataFrame, cuts: _BlockBoundaries, has_folds: bool = False
) -> _Side:
    return _Side(cuts.place(ratings).withColumn("movie_block", lit(0)), cuts, has_folds)


def _profile_ratings(ratings: DataFrame, rank: int) -> tuple[int, bool]:
    """Return the rating count and whether the movies fit within the broadcast threshold."""
    rating_count, movie_count = ratings.agg(
        count("*"), approx_count_distinct("movie_id")
    ).first()
    return (
        rating_count,
        movie_count * least_squares.equation_bytes(rank) <= joins.BROADCAST_BYTES,
    )


def _attach_factor_list(
    blocks: DataFrame, name: str, solutions: DataFrame
) -> DataFrame:
    """Broadcast a small ``id, factors`` table to every block as a sorted array column."""
    factor_list = solutions.agg(
        sort_array(collect_list(struct("id", "factors"))).alias(name)
    )
    return blocks.crossJoin(broadcast(checkpoint(factor_list)))


def _fit_with_broadcast(
    by_user: _Side, settings: FactorSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie factors, broadcasting movie factors to avoid shuffling the blocks."""
    spark = by_user.blocks.sparkSession
    solver = _build_solver(settings)
    num_tasks = round_up_to_core_multiple(
        spark, task_count(spark, by_user.cuts.ranges.count, BLOCKS_PER_TASK)
    )
    blocks = by_user.blocks.drop("readers").coalesce(num_tasks)
    num_solver_tasks = task_count(spark, num_tasks, SENDERS_PER_SOLVING_TASK)

    def solve_factors(input_blocks: DataFrame, build_equations: Callable) -> DataFrame:
        partial_sums = input_blocks.mapInArrow(
            build_equations, least_squares.SOLUTIONS_SCHEMA
        )
        by_id = partial_sums.repartition(num_solver_tasks, "id").sortWithinPartitions(
            "id"
        )
        return by_id.mapInArrow(
            solver.solve_ends, least_squares.SOLUTIONS_SCHEMA
        ).select("id", "factors")

    initial_factors = flatten(
        transform("ids", lambda user_id: _init_factors(settings, user_id))
    )
    input_blocks = blocks.withColumn("guess", initial_factors)
    for iteration in range(1, settings.iterations + 1):
        maybe_materialize = (
            materialize if iteration == settings.iterations else lambda rows: rows
        )
        movies = maybe_materialize(
            solve_factors(input_blocks, solver.partner_equations)
        )
        input_blocks = _attach_factor_list(blocks, "partner_factors", movies)
        if by_user.cuts.split_an_id:
            boundary_users = maybe_materialize(
                solve_factors(input_blocks, least_squares.end_equations)
            )
            input_blocks = _attach_factor_list(
                input_blocks, "end_factors", boundary_users
            )
    users = input_blocks.mapInArrow(solver.inner_factors, movies.schema)
    return (users.union(boundary_users) if by_user.cuts.split_an_id else users), movies


def _fit_with_shuffle(
    by_user: _Side, by_movie: _Side, settings: FactorSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie factors, shuffling each side's factors to the blocks that need them."""
    solver = _build_solver(settings)
    initial_factors = by_movie.partners().withColumn(
        "factors", _init_factors(settings, "id")
    )
    movies = by_movie.solve(initial_factors, solver)
    for iteration in range(1, settings.iterations):
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            movies = checkpoint(movies)
        users = by_user.solve(_replicate_to_blocks(movies), solver)
        movies = by_movie.solve(_replicate_to_blocks(users), solver)
    movies = materialize(movies)
    return by_user.solve(_replicate_to_blocks(movies), solver), movies


class RatingMatrix:
    """Complete ratings, partitioned once for reuse across fits.

    ``seq_no`` lets duplicate user-movie pairs spread across blocks. The layout is optimized for the
    given ``rank`` but supports fits of any rank.
    """

    def __init__(self, ratings: DataFrame, rank: int = FactorSettings.rank):
        self._spark = ratings.sparkSession
        self.size, use_broadcast = _profile_ratings(ratings, rank)
        build_boundaries = partial(_BlockBoundaries, ratings, self.size)
        if use_broadcast:
            self._sides = [_build_user_side(ratings, build_boundaries("user"))]
            self._fit = _fit_with_broadcast
        else:
            user_bounds, movie_bounds = map_concurrently(
                self._spark, build_boundaries, ENTITY_TYPES
            )
            blocked_ratings = movie_bounds.place(user_bounds.place(ratings))
            self._sides = map_concurrently(
                self._spark,
                partial(_Side, blocked_ratings),
                (user_bounds, movie_bounds),
            )
            self._fit = _fit_with_shuffle

    @classmethod
    def without_each_fold(
        cls, ratings: DataFrame, folds: Sequence[int], rank: int = FactorSettings.rank
    ) -> list["RatingMatrix"]:
        """Build a training matrix for each of ``folds``, holding out that ``fold`` (0 to 255).

        If the movies can be broadcast, all folds share a single shuffle of the ratings.
        """
        spark = ratings.sparkSession
        size, use_broadcast = _profile_ratings(ratings, rank)
        if not use_broadcast:
            training_sets = (ratings.filter(col("fold") != fold) for fold in folds)
            return map_concurrently(spark, partial(cls, rank=rank), training_sets)
        by_user = _build_user_side(
            ratings, _BlockBoundaries(ratings, size, "user"), has_folds=True
        )
        fold_sizes = dict(ratings.groupBy("fold").count().collect())

        def build_training_matrix(fold: int) -> RatingMatrix:
            matrix = cls.__new__(cls)
            matrix._spark, matrix.size = spark, size - fold_sizes.get(fold, 0)
            matrix._sides, matrix._fit = [by_user.without(fold)], _fit_with_broadcast
            return matrix

        return map_concurrently(spark, build_training_matrix, folds)

    def fit(
        self, settings: FactorSettings = FactorSettings(), store_users: bool = True
    ) -> FactorModel:
        """Fit a model, solving for movie factors and then user factors in each iteration.

        If ``store_users`` is false, the final user step is recomputed on every read. This avoids
        materializing all user factors when the caller reads them at most once.
        """
        if min(settings.iterations, settings.rank) < 1:
            raise ValueError("iterations and rank must be positive")
        if not self.size:
            return FactorModel(
                *(
                    create_literal_df(self._spark, [], _factor_schema(k))
                    for k in ENTITY_TYPES
                )
            )
        users, movies = self._fit(*self._sides, settings)
        if store_users:
            users = materialize(users)
        return FactorModel(*map(_select_factors, (users, movies), ENTITY_TYPES))


def fit_users(
    ratings: DataFrame, model: FactorModel, regularization: float
) -> DataFrame:
    """Fit ``factors`` per ``user_id`` against ``model``, which must contain every rated movie."""
    by_user = _build_user_side(
        ratings, _BlockBoundaries(ratings, ratings.count(), "user")
    )
    movies = LookupTable(model.movies.withColumnRenamed("movie_id", "id"), "id").join(
        by_user.partners()
    )
    solver = least_squares.NormalEquationSolver(model.rank, regularization)
    return _select_factors(materialize(by_user.solve(movies, solver)), "user")
