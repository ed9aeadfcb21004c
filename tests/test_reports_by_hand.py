"""Test reports on small datasets against hand-computed results."""

import pytest

from foldwise.plans.ratings.baselines import recommend_popular_for_new_users
from foldwise.plans.ratings.forecasts import catalog_coverage
from foldwise.plans.scores.reports import average_precision, calibration
from tests.support import collect_sorted_rows
from tests.tables import write_tables

LABEL_SCORE_PAIRS = [(1.0, 0.95), (0.0, 0.75), (1.0, 0.75), (0.0, 0.72), (1.0, 0.05)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    ascending_forecasts = [(1, movie, "m", float(movie), None) for movie in range(1, 9)]
    tables = {
        "class_scores": [
            (i, "s", 1, 1, pair[0], 0.0, pair[1])
            for i, pair in enumerate(LABEL_SCORE_PAIRS)
        ],
        "rating_forecasts": [
            *ascending_forecasts,
            (2, 8, "m", 1.0, None),
            (3, 1, "m", 1.0, None),
        ],
        "ratings": [
            (1, 1, 10, 5, 0),
            (2, 1, 20, 5, 0),
            (3, 2, 20, 4, 0),
            (4, 2, 20, 5, 0),
        ]
        + [(5, 2, 30, 1, 0)],
        "viewer_requests": [(1, 1, None), (2, 9, None), (3, 9, None), (4, None, None)],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def test_average_precision_is_mean_precision_at_each_positive(spark, data_dir):
    [row] = average_precision(spark, data_dir).collect()
    assert row[-1] == pytest.approx((1 / 1 + 2 / 3 + 3 / 5) / 3)


def test_calibration_bins(spark, data_dir):
    bins = collect_sorted_rows(
        calibration(spark, data_dir), "band", "cases", "mean_score", "positive_share"
    )
    assert bins == [
        (1, 1, 0.05, 1),
        (8, 3, pytest.approx(0.74), 1 / 3),
        (10, 1, 0.95, 1),
    ]


def test_catalog_coverage(spark, data_dir):
    # Movies 4 to 8 and movie 1 are recommended; movie 8 is recommended to two of the three users.
    assert collect_sorted_rows(catalog_coverage(spark, data_dir)) == [
        ("m", 3, 8, 6, 6 / 8, 2 / 3)
    ]


def test_new_user_recommendations_rank_by_bayesian_average(spark, data_dir):
    # Each movie's average is smoothed with two prior ratings at the global mean of 4.
    expected = [
        (9, 1, 20, (14 + 8) / 5),
        (9, 2, 10, (5 + 8) / 3),
        (9, 3, 30, (1 + 8) / 3),
    ]
    assert (
        collect_sorted_rows(
            recommend_popular_for_new_users(spark, data_dir, prior_ratings=2)
        )
        == expected
    )
