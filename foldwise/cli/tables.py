"""Command for running any job on the standard tables."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldwise.cli.commands import argument, command
from foldwise.plans.health import (
    chain,
    features,
    messages,
    models,
    preparation,
    retraining,
)
from foldwise.plans.ratings import (
    baselines,
    dataset,
    forecasts,
    ingest,
    recommender,
    release,
    splits,
)
from foldwise.plans.scores import reports
from foldwise.streaming import backfills

_MODULES = (
    *(ingest, dataset, release, splits, baselines, recommender, forecasts),
    *(preparation, features, models, retraining, messages, chain, backfills, reports),
)


def _is_table_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
        and _is_table_job(function)
    }


def _format_job_summary(name: str, job: Callable) -> str:
    summary = job.__doc__.splitlines()[0].partition("; see ")[0]
    return f"  {name}\n      {summary.rstrip('.')}."


_JOBS = discover_table_jobs()


@command(
    argument("name", "one of the jobs below", choices=_JOBS, metavar="JOB"),
    argument("data_dir", "the folder with the standard Parquet tables"),
    argument(
        "--output",
        "where a job that writes files keeps them; by default they are scratch",
    ),
    epilog="\n".join(["jobs:", *map(_format_job_summary, _JOBS, _JOBS.values())]),
)
def run(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a job or a report on the standard tables."""
    job = _JOBS[given.name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, given.data_dir, output_dir=given.output)
    return job(spark, given.data_dir)


COMMANDS = (run,)
