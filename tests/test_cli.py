"""End-to-end tests that run CLI commands in sequence on text files."""

import random

import pytest

from foldwise import cli
from foldwise.cli.tables import discover_table_jobs
from foldwise.learning.classifiers import Classifier
from foldwise.sources.run_log import RunLog
from tests.support import read_part_file_lines, collect_sorted_rows, write_files
from tests.tables import generate_low_rank_ratings


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner using the test Spark session; ``@name`` expands to ``tmp_path/name``."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_rating_commands(spark, run, tmp_path, capsys):
    lines = [
        "\t".join(map(str, row[1:]))
        for row in generate_low_rank_ratings(users=10, movies=20)
    ]
    write_files(tmp_path / "log", {"all.tsv": lines})

    assert run("folds @log @sets --folds 2") == 0
    assert sorted(read_part_file_lines(tmp_path / "sets/fold1.base")) == sorted(
        lines[(len(lines) + 1) // 2 :]
    )
    assert run("holdout @log @sets few 1 2 --max-test 7") == 0
    assert len(read_part_file_lines(tmp_path / "sets/few.test")) == 7
    assert run("merge @sets/few.base @sets/few.test @history") == 0
    assert run("export @history/merged @sorted") == 0
    assert read_part_file_lines(tmp_path / "sorted") == sorted(lines)
    assert run("load @sorted @loaded") == 0
    assert run("folds @loaded @sets --folds 2") == 0

    options = "--iterations 3 --rank 2 --seed 7 --experiment small --run-log @runs"
    assert run(f"train-recommender @sets/few.base @fit --users {2**33} {options}") == 0
    assert "ratings_read" in capsys.readouterr().out
    assert run("runs --run-log @runs") == 0
    assert "train_and_recommend" in capsys.readouterr().out
    runs_df = RunLog(spark, str(tmp_path / "runs")).read()
    assert collect_sorted_rows(runs_df, "experiment_name", "factor_rank", "seed") == [
        ("small", 2, 7)
    ]
    assert run("refresh @fit/model @sets/few.base @sets/few.test @fresh") == 0
    assert run("refresh @fit/model @sets/few.base @sets/few.test @fit") == 1
    assert run("similar @fresh/model --count 1") == 0
    assert (
        run("--save @lists recommend @fit/model --count 2 --exclude @log --nested") == 0
    )
    recommendation_rows = spark.read.parquet(str(tmp_path / "lists")).collect()
    assert [len(row.recommendations) for row in recommendation_rows] == [2] * 10
    assert (
        run("predict-ratings @fit/model @sets/few.test @predicted @bad @position") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/predicted/*").count() == 7


def test_survey_commands_accept_arbitrary_columns(run, tmp_path, capsys):
    rng = random.Random(0)
    ages = [rng.randint(1, 13) for _ in range(200)]
    records = [f"{age},{float(age > 6)},{rng.random()}" for age in ages]
    write_files(
        tmp_path / "raw", {"wave.csv": ["Age,Smoker,Body Mass", *records, ",9,"]}
    )

    assert run("prepare @raw @offline @online --target Smoker") == 0
    assert run("prepare @raw @offline @online --target Smoker") == 1
    assert "already exists" in capsys.readouterr().err
    assert run("train @offline @model @training --target Smoker --learner tree") == 0
    assert run("predict @model @raw") == 1
    assert run("predict @model @online") == 1
    assert "id 200" in capsys.readouterr().err
    assert run("predict @model @online --quarantine @incomplete") == 0
    assert "probability" in capsys.readouterr().out
    assert run("replay @online @topic --target Smoker") == 0
    score_command = (
        "score @model @topic @predictions @invalid @position --start earliest --strict"
    )
    assert run(score_command) == 1
    assert "message 0:200 is invalid" in capsys.readouterr().err
    assert run("review @position") == 0
    assert "0:200" in capsys.readouterr().out
    assert run("review @position --clear 0:200") == 0
    assert run(score_command) == 0
    assert run("watch @predictions @watching --start earliest") == 0
    assert '"prediction":1.0' in capsys.readouterr().out


def test_fractions_delimiter_and_training_options(spark, run, tmp_path):
    records = [f"{age};{age % 2}" for age in range(400)]
    write_files(tmp_path / "raw", {"wave.csv": ['"a;ge";smoker', *records]})
    assert run("prepare @raw @offline @online --delimiter ; --fractions 0=1 1=0.5") == 0
    assert {
        line.split(";")[-2] for line in read_part_file_lines(tmp_path / "online")
    } == {"smoker", "1.0"}

    options = "--learner tree --max-depth 2 --max-bins 5 --train-share 0.3 --seed 4"
    assert (
        run(f"--save @report train @offline @model @training --delimiter ; {options}")
        == 0
    )
    tree_model = Classifier.load(str(tmp_path / "model")).trees
    assert (tree_model.getMaxDepth(), tree_model.getMaxBins()) == (2, 5)
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert report_df.selectExpr("(tp + fp + fn + tn) / usable_rows").first()[0] > 0.6


def test_runs_jobs_on_standard_tables(run, small_dir, tmp_path, capsys):
    assert run(f"run dataset_counts {small_dir}") == 0
    assert "total_rows" in capsys.readouterr().out
    assert run(f"run encode_occupations {small_dir} --output @kept") == 0
    assert (tmp_path / "kept/dictionary/_SUCCESS").exists()
    assert {"exact_auc", "score_messages", "five_fold_files"} < set(
        discover_table_jobs()
    )


@pytest.mark.parametrize(
    "line", ["", "run no_such_job @", "--conf no_value folds @a @b"]
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
