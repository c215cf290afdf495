"""Command-line interface: run a job on raw files, or a query on a directory of tables."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any, get_args

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from backshelf.plans.attributes import run_attributes
from backshelf.plans.clustering import run_clustering
from backshelf.plans.features import CategoryTerms
from backshelf.plans.line_topics import run_line_topics
from backshelf.plans.profiling import run_profile
from backshelf.plans.recommender import SETTING_CHOICES, Settings, run_recommender
from backshelf.queries import (
    catalog,
    features,
    files,
    models,
    popularity,
    recommendations,
    similarity,
    updates,
)
from backshelf.scratch import get_table_size
from backshelf.session import build_session
from backshelf.sources.lines import read_lines
from backshelf.sources.outputs import JobResult, OutputFolder
from backshelf.sources.tables import stop_list

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        files,
        popularity,
        catalog,
        features,
        recommendations,
        similarity,
        models,
        updates,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
_CHOICES = {**SETTING_CHOICES, "terms": get_args(CategoryTerms), "name": tuple(QUERIES)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and print its report metrics as JSON."""
    options = vars(_build_parser().parse_args(argv))
    result = options.pop("run")(build_session(), **options)
    print(json.dumps(result.figures))


def _recommend(
    spark: SparkSession,
    ratings_path: str,
    metadata_path: str,
    output_path: str,
    stop_words_path: str = "",
    write_candidates: bool = False,
    **settings: Any,
) -> JobResult:
    """Run the recommender on raw files. Uses Spark's English stop words unless a stop word file is given."""
    if stop_words_path:
        stop_words = stop_list(read_lines(spark, stop_words_path))
    else:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return run_recommender(
        spark,
        ratings_path,
        metadata_path,
        output_path,
        stop_words,
        Settings(**settings),
        write_candidates,
    )


def _query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> JobResult:
    """Run a query on a directory of Parquet tables and write the result under the query's name."""
    output = OutputFolder(spark, output_path)
    result_df = output.write(name, QUERIES[name](spark, data_dir))
    return JobResult(
        {name: result_df}, output.report(n_rows=get_table_size(result_df).n_rows)
    )


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(prog="backshelf", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    jobs = {
        "recommend": _recommend,
        "profile": run_profile,
        "cluster": run_clustering,
        "topics": run_line_topics,
        "attributes": run_attributes,
        "query": _query,
    }
    for job_name, job_fn in jobs.items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=job_fn)
        for parameter in list(inspect.signature(job_fn).parameters.values())[1:]:
            if parameter.kind is parameter.VAR_KEYWORD:
                for field in dataclasses.fields(Settings):
                    _add_argument(subparser, field.name, field.default)
            else:
                _add_argument(subparser, parameter.name, parameter.default)
    return parser


def _add_argument(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = "--" + name.replace("_", "-")
    choices = _CHOICES.get(name)
    if default is inspect.Parameter.empty:
        parser.add_argument(name, choices=choices, metavar=name)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            choices=choices,
            help=f"default: {default!r}",
        )
