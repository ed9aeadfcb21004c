"""Test the factor model on synthetic low-rank ratings and recommendations against brute force."""

import subprocess
import sys
from collections import Counter
from functools import partial
from itertools import product
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
import pytest

from foldwise import paths
from foldwise.errors import MalformedLineError
from foldwise.learning import least_squares, recommendations
from foldwise.learning.factors import FactorModel, FactorSettings, RatingMatrix
from foldwise.learning.least_squares import (
    NormalEquationSolver,
    pack_block,
    solve_non_negative,
)
from foldwise.learning.recommendations import recommend
from foldwise.operators.errors import error_sums, prediction_error
from foldwise.plans.ratings import recommender
from foldwise.plans.ratings.sql import COLD_START_COUNTS
from foldwise.schema import TABLES
from foldwise.sources.run_log import RunLog
from foldwise.sources.tables import create_literal_df
from foldwise.workspace import materialize
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
    write_files,
)
from tests.tables import generate_low_rank_ratings, write_tables

RARE_RATINGS = [(-1, -5, 2**40, 3, None), (-2, 2**33, 17, 3, 0), (-3, 2**33, 17, 3, 0)]
VALID_RATINGS = generate_low_rank_ratings() + RARE_RATINGS
INVALID_RATINGS = [(-4, None, 1, 3, 0), (-5, 1, None, 3, 0), (-6, 1, 1, None, 0)]
RATING_STDDEV = pstdev(row[3] for row in VALID_RATINGS)
QUERY_USER_IDS = [2**33 + 1, 2**33 + 1, -5, 1, None]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    requests = [(i, user, None) for i, user in enumerate(QUERY_USER_IDS)]
    tables = {"ratings": VALID_RATINGS + INVALID_RATINGS, "viewer_requests": requests}
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def create_factor_model(spark, users, movies):
    return FactorModel(
        create_literal_df(spark, users.items(), "user_id BIGINT, factors ARRAY<FLOAT>"),
        create_literal_df(
            spark, movies.items(), "movie_id BIGINT, factors ARRAY<FLOAT>"
        ),
    )


def recommend_brute_force(users, movies, rated=(), count=5):
    for user, user_factors in sorted(users.items()):
        unrated = [movie for movie in movies if (user, movie) not in rated]
        ranked = sorted(
            (-np.dot(user_factors, movies[movie]), movie) for movie in unrated
        )
        for rank, (neg_score, movie) in enumerate(ranked[:count], 1):
            yield user, rank, movie, -neg_score


@pytest.mark.parametrize("many_blocks", [False, True])
def test_recommendations_match_brute_force(spark, request, many_blocks):
    if many_blocks:
        request.getfixturevalue("large_data_paths")
    rng = np.random.default_rng(0)
    users = {2**35 + user: (rng.integers(0, 4, 3) / 2).tolist() for user in range(45)}
    movies = {
        7 * movie - 90: (rng.integers(0, 4, 3) / 2).tolist() for movie in range(40)
    }
    users |= {0: [0.0] * 3, 1: [1.0] * 3, 2: [1.0] * 3}
    rated = {(user, movie) for user in users for movie in movies if rng.random() < 0.3}
    rated |= {(1, movie) for movie in movies} | {
        (2, movie) for movie in list(movies)[3:]
    }
    pairs = [*rated, *rated, (0, 555), (555, 1)]
    exclude_df = create_literal_df(spark, pairs, "user_id BIGINT, movie_id BIGINT")
    model = create_factor_model(spark, users, movies)
    assert collect_sorted_rows(recommend(model)) == [
        *recommend_brute_force(users, movies)
    ]
    assert collect_sorted_rows(recommend(model, exclude=exclude_df)) == [
        *recommend_brute_force(users, movies, rated)
    ]


def test_recommend_prunes_blocks_that_cannot_reach_top_n(
    spark, large_data_paths, monkeypatch
):
    visit_counts = []
    tile_winners = recommendations._tile_winners

    def spy_tile_winners(visits_df, *args):
        visit_counts.append(visits_df.count())
        return tile_winners(visits_df, *args)

    monkeypatch.setattr(recommendations, "_tile_winners", spy_tile_winners)
    users = {user: [1.0, 0.0] for user in range(9)} | {9: [0.0, 1.0]}
    movies = {movie: [float(movie), 0.0] for movie in range(1, 48)} | {0: [0.0, 0.5]}
    assert collect_sorted_rows(
        recommend(create_factor_model(spark, users, movies))
    ) == [*recommend_brute_force(users, movies)]
    assert visit_counts == [10, 4]


def test_recommend_supports_large_top_n(spark):
    users = {1: [1.0, 0.0]}
    movies = {movie: [movie % 97 / 4, movie % 89 / 2] for movie in range(5_001)}
    recs_df = recommend(create_factor_model(spark, users, movies), count=1_001)
    assert collect_sorted_rows(recs_df) == [
        *recommend_brute_force(users, movies, count=1_001)
    ]


def test_predictions_are_unclipped_and_drop_unknown_pairs(spark):
    model = create_factor_model(spark, {1: [2.0, 0.5]}, {8: [3.0, 1.0]})
    pairs = [(1, 8), (1, 8), (1, 9), (2, 8), (None, 8)]
    predictions_df = model.predict(
        create_literal_df(spark, pairs, "user_id BIGINT, movie_id BIGINT")
    )
    assert collect_sorted_rows(predictions_df) == [(1, 8, 6.5)] * 2


def test_exported_factors_reconstruct_ratings(spark, planted_dir, tmp_path):
    exported = recommender.fit_and_export(spark, planted_dir, str(tmp_path)).collect()
    counts = Counter(
        key for row in VALID_RATINGS for key in (("user", row[1]), ("movie", row[2]))
    )
    assert {(row.kind, row.entity_id): row.rating_count for row in exported} == counts
    factors = {(row.kind, row.entity_id): row.factors for row in exported}
    assert all(len(vector) == 10 and min(vector) >= 0 for vector in factors.values())
    errors = [
        np.dot(factors["user", row[1]], factors["movie", row[2]]) - row[3]
        for row in VALID_RATINGS
    ]
    assert np.sqrt(np.mean(np.square(errors))) < 0.5 * RATING_STDDEV
    saved_model = FactorModel.load(spark, str(tmp_path / "model"))
    assert all(
        factors["user", user] == vector for user, vector in saved_model.users.collect()
    )


def solve_nnls_brute_force(fixed_factors, ratings, regularization=0.1):
    """Solve regularized non-negative least squares by trying every set of free variables."""
    fixed_factors, rank = np.array(fixed_factors), len(fixed_factors[0])
    gram = fixed_factors.T @ fixed_factors / len(ratings) + regularization * np.eye(
        rank
    )
    rhs = fixed_factors.T @ ratings / len(ratings)
    candidates = []
    for is_free in map(np.array, product([False, True], repeat=rank)):
        factors = np.zeros(rank)
        factors[is_free] = np.linalg.solve(gram[is_free][:, is_free], rhs[is_free])
        if factors.min() >= 0:
            candidates.append(factors)
    return min(
        candidates, key=lambda factors: factors @ gram @ factors / 2 - rhs @ factors
    )


def assert_user_factors_optimal(users, movies, ratings):
    for user, factors in users.items():
        samples = [
            (movies[row[2]], row[3])
            for row in ratings
            if row[1] == user and row[2] in movies
        ]
        assert factors == pytest.approx(
            solve_nnls_brute_force(*zip(*samples)), abs=1e-6
        )


def test_nnls_solver_matches_brute_force():
    rng = np.random.default_rng(0)
    fixed_factors = rng.normal(size=(300, 3, 5))
    ratings = rng.normal(size=(300, 3))
    ratings[0] = 0
    grams = fixed_factors.transpose(0, 2, 1) @ fixed_factors / 3 + 1e-4 * np.eye(5)
    actual = solve_non_negative(
        grams, np.einsum("nij,ni->nj", fixed_factors, ratings) / 3
    )
    expected = [
        solve_nnls_brute_force(*case, 1e-4) for case in zip(fixed_factors, ratings)
    ]
    assert actual == pytest.approx(np.array(expected), abs=1e-7)


def test_factors_are_optimal_and_unchanged_when_user_spans_blocks(spark, request):
    user_rows = [row for row in VALID_RATINGS if row[1] == 2**33 + 1]
    rows = VALID_RATINGS + [(-10 - i, *row[1:]) for i, row in enumerate(user_rows * 40)]

    def fit_and_check():
        matrix = RatingMatrix(create_literal_df(spark, rows, TABLES["ratings"]))
        model = matrix.fit(FactorSettings(iterations=4, rank=4))
        users = dict(collect_sorted_rows(model.users))
        movies = dict(collect_sorted_rows(model.movies))
        assert_user_factors_optimal(users, movies, rows)
        max_size = max(
            len(row.ratings) for side in matrix._sides for row in side.blocks.collect()
        )
        return np.array([*users.values(), *movies.values()]), max_size

    unsplit_factors, max_block_size = fit_and_check()
    assert max_block_size == len(rows)
    request.getfixturevalue("large_data_paths")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        split_factors, max_block_size = fit_and_check()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert max_block_size < 800 < 40 * len(user_rows)
    assert split_factors == pytest.approx(unsplit_factors, abs=1e-5)


def test_small_catalog_uses_one_layout_and_gives_same_factors(spark, monkeypatch):
    user_rows = [row for row in VALID_RATINGS if row[1] == 2**33 + 1]
    rows = VALID_RATINGS + [(-10 - i, *row[1:]) for i, row in enumerate(user_rows * 40)]
    monkeypatch.setattr("foldwise.learning.factors.RATINGS_PER_BLOCK", (400, 400))
    monkeypatch.setattr("foldwise.learning.factors.BLOCKS_PER_TASK", (4, 4))

    def fit_and_check(layouts):
        matrix = RatingMatrix(create_literal_df(spark, rows, TABLES["ratings"]))
        assert len(matrix._sides) == layouts
        assert matrix._sides[0].cuts.split_an_id
        model = matrix.fit(FactorSettings(iterations=2, rank=4))
        return collect_sorted_rows(model.users), collect_sorted_rows(model.movies)

    users, movies = fit_and_check(layouts=1)
    assert_user_factors_optimal(dict(users), dict(movies), rows)
    monkeypatch.setattr("foldwise.operators.joins.BROADCAST_BYTES", -1)
    for broadcast_rows, shuffle_rows in zip((users, movies), fit_and_check(layouts=2)):
        assert broadcast_rows == [
            (key, pytest.approx(vector, abs=1e-5)) for key, vector in shuffle_rows
        ]


@pytest.mark.parametrize("users_per_block", [10, 1_000])
def test_task_emits_one_partial_sum_per_movie_regardless_of_user_count(users_per_block):
    def make_block(block_index):
        users = np.repeat(np.arange(users_per_block) + block_index * users_per_block, 2)
        ones = np.ones(len(users), np.int32)
        movies = np.tile([7, 10 + block_index], users_per_block)
        columns = dict(
            block=ones, id=users, reader=ones, partner=movies, rating=3 * ones
        )
        initial_factors = pa.array([np.full(users_per_block, 2, np.float32)])
        return (
            pack_block(pa.table(columns))
            .append_column("guess", initial_factors)
            .to_batches()[0]
        )

    [batch] = NormalEquationSolver(rank=1, regularization=0.1).partner_equations(
        map(make_block, range(3))
    )
    block_sums = users_per_block * np.array([2 * 2, 2 * 3, 1])
    assert batch["id"].to_pylist() == [7, 10, 11, 12]
    assert batch["sums"].to_pylist() == np.outer([3, 1, 1, 1], block_sums).tolist()


@pytest.mark.parametrize(
    "odd_rating, width", [(-3, 1), (128, 4), (3.5, 4), (0.1, 8), (2**31 - 1, 8)]
)
def test_pack_block_is_compact_and_lossless(odd_rating, width):
    ratings = [4] * 299 + [odd_rating]
    zeros = np.zeros(300, np.int32)
    columns = dict(
        block=zeros, id=zeros, reader=zeros, partner=np.arange(300), rating=ratings
    )
    block = pack_block(pa.table(columns))
    assert block.select(["places", "ratings"]).nbytes <= 300 * (2 + width) + 16
    indices, unpacked_ratings, _ = least_squares._unpack_segments(block)
    assert (indices.tolist(), unpacked_ratings.tolist()) == ([*range(300)], ratings)


@pytest.mark.parametrize("broadcast_bytes, layouts", [(2**20, 1), (-1, 2)])
def test_folds_share_layout_and_fit_their_own_training_set(
    spark, monkeypatch, broadcast_bytes, layouts
):
    user_rows = [row for row in VALID_RATINGS if row[1] == 2**33 + 1]
    rows = VALID_RATINGS[-500:] + [
        (-10 - i, *row[1:]) for i, row in enumerate(user_rows * 40)
    ]
    # The rare user and the rare movie occur in one fold only.
    rows_with_fold = [
        (*row, 1 if row in RARE_RATINGS else row[0] % 2 + 1) for row in rows
    ]
    ratings_df = create_literal_df(
        spark, rows_with_fold, f"{TABLES['ratings']}, fold INT"
    )
    settings = FactorSettings(iterations=2, rank=3)
    expected = RatingMatrix(ratings_df.filter("fold != 1")).fit(settings)

    monkeypatch.setattr("foldwise.learning.factors.RATINGS_PER_BLOCK", (400, 400))
    monkeypatch.setattr("foldwise.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    matrices = RatingMatrix.without_each_fold(ratings_df, (1, 2))
    assert len({matrix._sides[0].cuts for matrix in matrices}) == layouts
    assert [matrix.size for matrix in matrices] == [
        sum(row[-1] != k for row in rows_with_fold) for k in (1, 2)
    ]
    model = matrices[0].fit(settings)
    for actual_df, expected_df in (
        (model.users, expected.users),
        (model.movies, expected.movies),
    ):
        expected_rows = [
            (key, pytest.approx(vector, abs=1e-5))
            for key, vector in collect_sorted_rows(expected_df)
        ]
        assert collect_sorted_rows(actual_df) == expected_rows


def test_refresh_refits_only_users_with_new_ratings(spark, tmp_path):
    users = {1: [1.0, 1.0], 2: [0.5, 0.5]}
    movies = {8: [2.0, 0.25], 9: [0.0, 1.5]}
    history = [(1, 1, 8, 4, 0), (2, 2, 9, 3, 0), (3, 1, None, 3, 0)]
    new_ratings = [
        (0, 1, 9, 5, 0),
        (0, 1, 9, 5, 0),
        (0, 2**40, 8, 9, 0),
        (0, 2, 77, 1, 0),
    ]
    # The malformed line is synthetic test data.
    lines = ["\t".join(map(str, row[1:])) for row in new_ratings] + ["no rating"]
    create_factor_model(spark, users, movies).save(str(tmp_path / "saved"))
    path_args = (
        str(tmp_path / "saved"),
        write_files(tmp_path / "in", {"a": lines}),
        str(tmp_path),
    )
    history_df = create_literal_df(spark, history, TABLES["ratings"])
    refresh = partial(recommender.refresh_users, history_df, *path_args)
    rows = collect_sorted_rows(refresh())
    assert [row[1:4] for row in rows] == [
        (8, 0, 1),
        (9, 0, 1),
        (1, 1, 3),
        (2, 0, 1),
        (2**40, 1, 1),
    ]
    assert {row[1]: row[4] for row in rows if not row[2]} == movies | {2: users[2]}
    assert_user_factors_optimal(
        {row[1]: row[4] for row in rows if row[2]}, movies, history + new_ratings
    )
    assert collect_sorted_rows(refresh()) == rows
    assert (
        dict(collect_sorted_rows(FactorModel.load(spark, path_args[0]).users)) == users
    )


def test_neighbors_have_highest_cosine_similarity(spark, large_data_paths):
    factors = np.random.default_rng(0).random((30, 3)).astype(np.float32).astype(float)
    unit_vectors = factors / np.linalg.norm(factors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(30)
    model = create_factor_model(
        spark, {}, dict(enumerate([*factors.tolist(), [0.0] * 3]))
    )
    rows = collect_sorted_rows(recommendations.find_similar_movies(model))
    assert [movie for movie, _ in rows] == [*range(30)]
    for movie, neighbors in rows:
        nearest = np.argsort(-similarities[movie])[:5]
        assert neighbors == [
            (i, pytest.approx(similarities[movie, i], abs=1e-6)) for i in nearest
        ]


def test_runs_are_logged_under_their_experiment_on_start(spark, empty_dir, tmp_path):
    runs_df = recommender.experiment_log(spark, empty_dir, str(tmp_path))
    expected = [("baseline", 1, 10, 0), ("baseline", 2, 10, 1), ("compact", 1, 2, 0)]
    assert (
        collect_sorted_rows(runs_df, "experiment_name", "run_no", "factor_rank", "seed")
        == expected
    )
    assert runs_df.select("experiment_id").distinct().count() == 2
    log = RunLog(spark, str(tmp_path / "runs"))
    log.start("compact", "unfinished", FactorSettings())
    active_runs_df = log.read().filter("ended_at IS NULL")
    assert collect_sorted_rows(active_runs_df, "run_name", "run_no") == [
        ("unfinished", 2)
    ]


def test_default_run_log_persists_across_applications(spark, request):
    settings = {"spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")}
    script = f"""
from foldwise.learning.factors import FactorSettings
from foldwise.session import build_session
from foldwise.sources.run_log import RunLog
RunLog(build_session("local[1]", {settings})).start("earlier", "run", FactorSettings())
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=request.config.rootpath, check=True
    )
    assert RunLog(spark).read().filter("experiment_name = 'earlier'").count() == 1


def test_holdout_predicts_first_ten_ratings_per_user_except_cold_start(
    spark, planted_dir
):
    user_counts = Counter()
    test_rows = []
    train_rows = []
    for row in sorted(VALID_RATINGS):
        user_counts[row[1]] += 1
        (test_rows if user_counts[row[1]] <= 10 else train_rows).append(row[:4])
    users = {row[1] for row in train_rows}
    movies = {row[2] for row in train_rows}
    rows = collect_sorted_rows(recommender.holdout_predictions(spark, planted_dir))
    expected = [row for row in test_rows if row[1] in users and row[2] in movies]
    assert [row[:4] for row in rows] == expected
    assert fmean((row[4] - row[3]) ** 2 for row in rows) ** 0.5 < 0.6 * RATING_STDDEV


def test_error_by_activity_scores_latest_ratings(spark, planted_dir):
    expected = Counter()
    for count in Counter(row[1] for row in VALID_RATINGS).values():
        if count > 10:
            expected[2 ** ((count - 10).bit_length() - 1)] += 10
    rows = recommender.error_by_activity(spark, planted_dir).collect()
    assert {row.least_ratings: row.scored_rows for row in rows} == expected
    assert all(row.rmse < 0.6 * RATING_STDDEV for row in rows)


def test_cross_validation_scores_all_pairs_except_cold_start(spark, planted_dir):
    rows = recommender.five_fold_rmse(spark, planted_dir).orderBy("fold").collect()
    counts = sorted(fetch_sql_rows(planted_dir, COLD_START_COUNTS))
    expected = [
        (fold, num_known, size - num_known) for fold, size, num_known, *_ in counts
    ]
    assert [row[:3] for row in rows] == expected
    assert all(row.rmse < 0.6 * RATING_STDDEV for row in rows)
    assert rows[0].mean_rmse == pytest.approx(fmean(row.rmse for row in rows))


def test_tuning_flags_best_run_and_preserves_earlier_runs(
    spark, planted_dir, empty_dir, tmp_path
):
    run_log = str(tmp_path / "runs")
    assert recommender.tune_runs(spark, empty_dir, run_log).filter("is_best").isEmpty()
    rows = recommender.tune_runs(spark, planted_dir, run_log).orderBy("rmse").collect()
    assert [row.is_best for row in rows] == [True] + [False] * 5
    assert [row.regularization for row in rows[-2:]] == [1.0, 1.0]
    logged_runs = collect_sorted_rows(RunLog(spark, run_log).read(), "rmse")
    assert logged_runs == [(None,)] * 6 + [(row.rmse,) for row in rows]


def test_recommend_requested_deduplicates_and_drops_unknown_users(spark, planted_dir):
    recs = collect_sorted_rows(
        recommender.recommend_requested(spark, planted_dir), "user_id", "place"
    )
    assert recs == [(user, rank) for user in (-5, 2**33 + 1) for rank in range(1, 6)]


def test_rated_movies_are_not_recommended(spark, planted_dir, empty_dir):
    recs = collect_sorted_rows(
        recommender.recommend_unrated(spark, planted_dir), "user_id", "movie_id"
    )
    assert not set(recs) & {row[1:3] for row in VALID_RATINGS}
    assert Counter(user for user, _ in recs) == {row[1]: 5 for row in VALID_RATINGS}
    assert recommender.recommend_unrated(spark, empty_dir).isEmpty()


def test_train_and_recommend_end_to_end_from_text_files(spark, tmp_path):
    lines = ["\t".join(map(str, row[1:])) for row in generate_low_rank_ratings()]
    # The malformed line is synthetic test data.
    input_dir = write_files(
        tmp_path / "in", {"a": lines[:900], "b": ["no rating", *lines[900:]]}
    )
    output_dir = str(tmp_path / "out")
    run_log = str(tmp_path / "runs")
    with pytest.raises(MalformedLineError):
        recommender.train_and_recommend(
            spark, input_dir, [1], output_dir, stop_on_bad_line=True
        )

    recs_df = recommender.train_and_recommend(
        spark, input_dir, [2**33, 1], output_dir, run_log=run_log
    )
    rows = recs_df.orderBy("place").collect()
    assert [(row.user_id, row.ratings_read) for row in rows] == [
        (2**33, len(lines))
    ] * 5
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
    assert rows[0].rmse < 0.6 * RATING_STDDEV
    runs = collect_sorted_rows(
        RunLog(spark, run_log).read(), "iterations", "regularization", "rmse"
    )
    assert runs == [(21, 0.1, rows[0].rmse)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "line_text"
    ) == [("no rating",)]


@pytest.fixture
def base_files_at_fit(spark, monkeypatch):
    """Record whether each input file of the rating matrix still exists when fitting starts."""
    exists_flags = []

    class SpyRatingMatrix(RatingMatrix):
        def __init__(self, ratings):
            super().__init__(ratings)
            self.files = ratings.inputFiles()

        def fit(self):
            exists_flags.extend(paths.exists(spark, path) for path in self.files)
            return super().fit(FactorSettings(iterations=1))

    monkeypatch.setattr(recommender, "RatingMatrix", SpyRatingMatrix)
    return exists_flags


def test_holdout_deletes_temp_ratings_before_fit(spark, planted_dir, base_files_at_fit):
    assert recommender.holdout_predictions(spark, planted_dir).collect()
    assert set(base_files_at_fit) == {False}


@pytest.fixture
def stored_ids(monkeypatch):
    """Limit fitting to two iterations and record the IDs whose factors are materialized."""
    ids, original_fit = set(), RatingMatrix.fit

    def spy_materialize(df):
        materialized_df = materialize(df)
        ids.update(row.id for row in materialized_df.collect())
        return materialized_df

    def fit_two_iterations(matrix, **kwargs):
        return original_fit(matrix, FactorSettings(iterations=2), **kwargs)

    monkeypatch.setattr("foldwise.learning.factors.materialize", spy_materialize)
    monkeypatch.setattr(RatingMatrix, "fit", fit_two_iterations)
    return ids


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_user_factors_match_with_and_without_materialization(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("foldwise.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    matrix = RatingMatrix(create_literal_df(spark, VALID_RATINGS, TABLES["ratings"]))
    fit = partial(matrix.fit, FactorSettings(iterations=1))
    assert collect_sorted_rows(fit(store_users=False).users) == collect_sorted_rows(
        fit().users
    )


def test_movie_neighbors_does_not_materialize_user_factors(
    spark, planted_dir, stored_ids
):
    rows = recommender.movie_neighbors(spark, planted_dir).collect()
    assert (
        stored_ids
        == {row.movie_id for row in rows}
        == {row[2] for row in VALID_RATINGS}
    )


def test_export_does_not_explode_ratings_or_materialize_users(
    spark, planted_dir, stored_ids
):
    exported_df = recommender.fit_and_export(spark, planted_dir)
    assert "Generate" not in get_physical_plan(exported_df)
    assert stored_ids == {row[2] for row in VALID_RATINGS}
    user_counts = collect_sorted_rows(
        exported_df.filter("kind = 'user'"), "entity_id", "rating_count"
    )
    assert dict(user_counts) == Counter(row[1] for row in VALID_RATINGS)


@pytest.mark.parametrize("broadcast_bytes, raters", [(2**20, [2]), (-1, [1, 2])])
def test_exclusions_are_prefiltered_for_later_blocks(
    spark, monkeypatch, broadcast_bytes, raters
):
    exclusions_per_call = []
    with_rated = recommendations._with_rated

    def spy_with_rated(visits_df, excluded_df):
        exclusions_per_call.append(
            collect_sorted_rows(excluded_df, "user_id", "movie_id")
        )
        return with_rated(visits_df, excluded_df)

    monkeypatch.setattr(recommendations, "_with_rated", spy_with_rated)
    monkeypatch.setattr(recommendations, "MOVIES_PER_BLOCK", (6, 12))
    monkeypatch.setattr("foldwise.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    users = {1: [1.0, 0.0], 2: [0.0, 1.0]}
    movies = {movie: [float(movie), 0.0] for movie in range(1, 24)} | {0: [0.0, 0.5]}
    rated = [*product(users, (1, 23))]
    exclude_df = create_literal_df(spark, rated, "user_id BIGINT, movie_id BIGINT")
    recs_df = recommend(create_factor_model(spark, users, movies), exclude=exclude_df)
    assert collect_sorted_rows(recs_df) == [
        *recommend_brute_force(users, movies, rated)
    ]
    assert exclusions_per_call[-1] == [(user, 1) for user in raters]


def track_row_reads(df):
    """Return a pass-through of ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_recommend_for_user_subset_scans_user_factors_once(spark):
    users = {user: [1.0 + user] for user in range(20)}
    movies = {8: [1.0], 9: [2.0]}
    model = create_factor_model(spark, users, movies)
    tracked_users_df, rows_read = track_row_reads(model.users)
    requested_users_df = recommender.create_users_df(spark, [3, 3, 99, None])
    recs_df = recommend(
        FactorModel(tracked_users_df, model.movies), users=requested_users_df
    )
    assert collect_sorted_rows(recs_df) == [
        *recommend_brute_force({3: users[3]}, movies)
    ]
    assert rows_read.value == len(users)


def test_large_refresh_filters_history_without_shuffle(spark, tmp_path, monkeypatch):
    plans, fit_users = [], recommender.fit_users

    def spy_fit_users(ratings_df, *args):
        plans.append(get_physical_plan(ratings_df))
        return fit_users(ratings_df, *args)

    monkeypatch.setattr(recommender, "fit_users", spy_fit_users)
    # The movies fit under this broadcast threshold, but the users with new ratings don't.
    monkeypatch.setattr("foldwise.operators.joins.BROADCAST_BYTES", 300)
    users = dict.fromkeys(range(30), [1.0, 1.0])
    movies = {8: [2.0, 0.25], 9: [0.0, 1.5]}
    history = [(user, user, 8, user % 5, 0) for user in users]
    new_ratings = [(user, user, 9, user % 3, 0) for user in range(10, 40)]
    model_dir = str(tmp_path / "saved")
    input_dir = str(tmp_path / "in")
    create_factor_model(spark, users, movies).save(model_dir)
    create_literal_df(spark, new_ratings, TABLES["ratings"]).write.parquet(input_dir)
    history_df = create_literal_df(spark, history, TABLES["ratings"])
    refreshed_df = recommender.refresh_users(
        history_df, model_dir, input_dir, str(tmp_path)
    )
    rows = collect_sorted_rows(
        refreshed_df.filter("kind = 'user'"), "entity_id", "factors"
    )
    assert [user for user, _ in rows] == [*range(40)]
    assert rows[:10] == [*users.items()][:10]
    assert_user_factors_optimal(dict(rows[10:]), movies, history + new_ratings)
    assert ["SortMergeJoin" in plan for plan in plans] == [False]


def test_error_by_activity_deletes_temp_ratings_before_fit(
    spark, planted_dir, base_files_at_fit
):
    assert recommender.error_by_activity(spark, planted_dir).collect()
    assert set(base_files_at_fit) == {False}


def test_ratings_are_sent_to_python_as_one_row_per_block_after_one_shuffle(
    spark, monkeypatch
):
    ratings_df = create_literal_df(spark, VALID_RATINGS, TABLES["ratings"])
    input_dfs = []
    map_in_arrow = type(ratings_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(ratings_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr("foldwise.learning.factors.RATINGS_PER_BLOCK", (400, 400))
    RatingMatrix(ratings_df)
    [blocks_df] = input_dfs
    assert get_physical_plan(blocks_df).count("Exchange") == 1
    blocks = blocks_df.collect()
    assert 1 < len(blocks) == len({row.block for row in blocks})
    actual = [
        entry
        for row in blocks
        for entry in zip(row.id, row.partner, row.rating, strict=True)
    ]
    assert sorted(actual) == sorted(row[1:4] for row in VALID_RATINGS)


def test_error_sums_evaluates_each_prediction_once(spark):
    model = create_factor_model(spark, {1: [1.0, 2.0]}, {8: [2.0, 0.25], 9: [0.0, 1.5]})
    ratings = [(1, 1, 8, 3, 0), (2, 1, 9, 5, 0), (3, 2, 9, 5, 0), (4, 1, 9, None, 0)]
    predictions_df = model.predict(create_literal_df(spark, ratings, TABLES["ratings"]))
    sums_df = error_sums(predictions_df, prediction_error("prediction"), ["user_id"])
    assert get_physical_plan(sums_df).count("[1] as double) *") == 1
    assert collect_sorted_rows(sums_df) == [(1, 2, 0.5**2 + 2**2)]
