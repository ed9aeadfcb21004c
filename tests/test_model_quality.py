"""Tests for model quality on the supplied tables with default hyperparameters."""

import pytest
from pyspark.sql.functions import col

from foldwise.learning.factors import filter_complete_ratings
from foldwise.plans.health import chain
from foldwise.plans.ratings import recommender
from foldwise.sources.ratings import select_valid_ratings, parse_rating_lines
from foldwise.sources.tables import read_table

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def ratings(spark, medium_dir):
    return filter_complete_ratings(read_table(spark, medium_dir, "ratings")).toPandas()


@pytest.fixture(scope="module")
def known_answers(spark, medium_dir):
    return read_table(spark, medium_dir, "survey_rows").where("smoker IN (0, 1)")[
        "id", "smoker"
    ]


def rmse(errors):
    return (errors**2).mean() ** 0.5


def compute_normalized_rmse(factors_df, ratings_pdf):
    factors = {(row.kind, row.entity_id): row.factors for row in factors_df.collect()}
    pairs = zip(ratings_pdf.user_id, ratings_pdf.movie_id)
    predictions = [
        sum(map(float.__mul__, factors["user", u], factors["movie", m]))
        for u, m in pairs
    ]
    return rmse(ratings_pdf.rating - predictions) / ratings_pdf.rating.std()


def test_exported_factors_fit_ratings(spark, medium_dir, ratings):
    assert (
        compute_normalized_rmse(recommender.fit_and_export(spark, medium_dir), ratings)
        < 0.7
    )


def test_refreshed_factors_fit_new_batch(spark, medium_dir, ratings):
    batch_df = select_valid_ratings(
        parse_rating_lines(read_table(spark, medium_dir, "rating_lines"))
    )
    known_movie_ratings_pdf = batch_df.toPandas().loc[
        lambda pdf: pdf.movie_id.isin(ratings.movie_id)
    ]
    assert (
        compute_normalized_rmse(
            recommender.refresh_from_delivery(spark, medium_dir),
            known_movie_ratings_pdf,
        )
        < 0.75
    )


@pytest.mark.parametrize(
    "job", [recommender.five_fold_rmse, recommender.experiment_log]
)
def test_every_fold_and_run_beats_mean_baseline(spark, medium_dir, ratings, job):
    assert (job(spark, medium_dir).toPandas().rmse < 0.85 * ratings.rating.std()).all()


def test_tuning_finds_regularization_with_low_rmse(spark, medium_dir, ratings):
    runs_pdf = recommender.tune_runs(spark, medium_dir).toPandas()
    assert runs_pdf.rmse.min() < 0.85 * ratings.rating.std()
    assert (
        runs_pdf.rmse[runs_pdf.regularization == 1].min()
        > runs_pdf.rmse[runs_pdf.regularization == 0.1].max()
    )


@pytest.mark.parametrize(
    "job", [recommender.recommend_requested, recommender.recommend_unrated]
)
def test_recommendations_are_diverse_and_highly_rated(spark, medium_dir, ratings, job):
    recommended_ids = job(spark, medium_dir).toPandas().movie_id
    assert recommended_ids.nunique() > 5
    assert (
        ratings.groupby("movie_id").rating.mean()[recommended_ids].mean()
        >= ratings.rating.mean() + 0.3
    )


def test_every_rated_movie_has_five_neighbors(spark, medium_dir, ratings):
    rows = recommender.movie_neighbors(spark, medium_dir).collect()
    assert {row.movie_id: row.rating_count for row in rows} == dict(
        ratings.movie_id.value_counts()
    )
    assert all(len(row.neighbors) == 5 * any(row.factors) for row in rows)


def test_pipeline_reaches_expected_accuracy_on_online_split(spark, medium_dir):
    labeled_df = chain.run_delivery_pipeline(spark, medium_dir).where(
        col("smoker").isin(0, 1)
    )
    assert (
        0.66
        <= labeled_df.selectExpr("avg(int(prediction = smoker))").first()[0]
        <= 0.85
    )
