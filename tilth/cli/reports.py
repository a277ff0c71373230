"""Commands that read tables: quality checks, the dashboard, weather, advice, models and reports."""

import inspect
import os
from argparse import Namespace
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from tilth.catalog import QUERIES, QUERIES_BY_TOPIC
from tilth.cli.commands import OUTPUT_ARGS, CommandGroup, argument, publish_or_show
from tilth.plans.advice.requests import advise_farm, advise_from_status, answer_requests
from tilth.plans.advice.texts import rule_of_thumb
from tilth.plans.dashboard.pages import Dashboard
from tilth.plans.dashboard.selection import ALL_CROPS
from tilth.plans.learning.crops import classify, evaluate_classifier, train_classifier
from tilth.plans.quality.labels import spellings
from tilth.plans.quality.layers import (
    check_layers,
    file_sizes,
    preview,
    region_counts,
    status_overview,
)
from tilth.plans.quality.readings import profile_columns
from tilth.plans.weather.live import with_live_weather
from tilth.season import utc_now
from tilth.sources.services import HostedModel, TextModel, WeatherService
from tilth.sources.table import Table, read_table

commands = CommandGroup()

# API keys are read from the environment to keep them out of process lists and shell histories.
WEATHER_KEY_ENV_VAR = "TILTH_WEATHER_KEY"
MODEL_KEY_ENV_VAR = "TILTH_MODEL_KEY"

WEATHER_URL_ARG = argument(
    "--weather-url",
    f"the current-weather endpoint; its key is ${WEATHER_KEY_ENV_VAR}",
    metavar="URL",
)
MODEL_ARGS = (
    argument(
        "--model-url",
        f"a chat-completions endpoint; its key is ${MODEL_KEY_ENV_VAR}",
        metavar="URL",
    ),
    argument(
        "--model",
        "the model's name at that endpoint, or else a Python module:function; default: fixed rules",
    ),
)
INSPECTIONS = {
    "rows": preview,
    "columns": profile_columns,
    "files": file_sizes,
    "labels": spellings,
    "regions": region_counts,
    "status": status_overview,
}


def _create_weather_service(args: Namespace) -> WeatherService:
    return WeatherService(
        args.weather_url, args.weather_url and os.environ.get(WEATHER_KEY_ENV_VAR)
    )


def _model(args: Namespace) -> TextModel:
    if args.model_url:
        api_key = os.environ.get(MODEL_KEY_ENV_VAR)
        return HostedModel(
            args.model_url,
            args.model,
            {"Authorization": f"Bearer {api_key}"} if api_key else {},
        )
    return resolve_name(args.model) if args.model else rule_of_thumb


def _list_jobs() -> str:
    lines = []
    for topic, queries in QUERIES_BY_TOPIC.items():
        lines += [
            "",
            f"{topic}:",
            *(
                f"  {query.__name__:28}{query.__doc__.splitlines()[0]}"
                for query in queries
            ),
        ]
    return "\n".join(lines)


@commands.add(
    argument(
        "layers", "a name and a path for each layer", nargs="+", metavar="NAME=PATH"
    ),
    *OUTPUT_ARGS,
)
def check(spark: SparkSession, args: Namespace) -> None:
    """Report whether each layer is readable, its size and its most frequent crops."""
    layer_paths = dict(layer.split("=", 1) for layer in args.layers)
    publish_or_show(check_layers(spark, layer_paths).orderBy("layer", "place"), args)


@commands.add(
    argument("table", "a table, Parquet files or a CSV file"),
    argument("aspect", "what to report", choices=INSPECTIONS),
    *OUTPUT_ARGS,
)
def examine(spark: SparkSession, args: Namespace) -> None:
    """Preview or profile a table."""
    publish_or_show(INSPECTIONS[args.aspect](read_table(spark, args.table)), args)


@commands.add(
    argument("daily", "the daily table"),
    argument("--today", "default: the current date in UTC", type=date.fromisoformat),
    argument("--date", "the selected date; default: today", type=date.fromisoformat),
    argument("--crop", "the selected crop; default: all", default=ALL_CROPS),
    WEATHER_URL_ARG,
)
def view(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard page for a date and crop."""
    today = args.today or utc_now().date()
    page = Dashboard(spark, args.daily, _create_weather_service(args)).page(
        args.date or today, args.crop, today
    )
    for panel_df in (page.headline, page.chart_rows, page.map_points):
        panel_df.show(truncate=False)


@commands.add(
    argument("places", "a table with the columns lat and lon"),
    argument(
        "--tasks",
        "how many tasks call the service at a time; default: one per core",
        type=int,
    ),
    WEATHER_URL_ARG,
    *OUTPUT_ARGS,
)
def weather(spark: SparkSession, args: Namespace) -> None:
    """Enrich each row of a table with the current weather at its coordinates."""
    publish_or_show(
        with_live_weather(
            read_table(spark, args.places),
            _create_weather_service(args),
            tasks=args.tasks,
        ),
        args,
    )


@commands.add(
    argument("requests", "the requests for advice"),
    argument("readings", "the raw or silver readings"),
    argument("replies", "the log of weather replies"),
    argument(
        "--threads",
        "how many prompts each task sends at a time; default: 1",
        type=int,
        default=1,
    ),
    *MODEL_ARGS,
    *OUTPUT_ARGS,
)
def advise(spark: SparkSession, args: Namespace) -> None:
    """Generate advice for a table of requests, using their logged weather responses."""
    input_dfs = (
        read_table(spark, path) for path in (args.requests, args.readings, args.replies)
    )
    publish_or_show(answer_requests(*input_dfs, _model(args), args.threads), args)


@commands.add(
    argument("readings", "the raw or silver readings"),
    argument("farm", "the farm's id"),
    WEATHER_URL_ARG,
    *MODEL_ARGS,
    *OUTPUT_ARGS,
)
def ask(spark: SparkSession, args: Namespace) -> None:
    """Generate advice for one farm using live weather."""
    publish_or_show(
        advise_farm(
            read_table(spark, args.readings),
            args.farm,
            _create_weather_service(args),
            _model(args),
        ),
        args,
    )


@commands.add(
    argument("status", "the status table"),
    argument("farm", "the farm's id"),
    argument(
        "--replies",
        "look the weather up in this log of replies, and do not ask the service",
        metavar="PATH",
    ),
    WEATHER_URL_ARG,
    *MODEL_ARGS,
    *OUTPUT_ARGS,
)
def consult(spark: SparkSession, args: Namespace) -> None:
    """Generate advice for one farm from only its latest readings. Faster than 'ask'."""
    weather_source = (
        read_table(spark, args.replies)
        if args.replies
        else _create_weather_service(args)
    )
    publish_or_show(
        advise_from_status(spark, args.status, args.farm, weather_source, _model(args)),
        args,
    )


@commands.add(
    argument("samples", "the labelled lab samples"),
    argument("model", "where to publish the model"),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and publish the crop model, and report its accuracy on held-out samples."""
    samples_df = read_table(spark, args.samples)
    model_table = Table(spark, args.model)
    train_classifier(samples_df, model_table)
    print(f"held-out accuracy: {evaluate_classifier(samples_df, model_table)[1]}")


@commands.add(
    argument("samples", "rows with the seven measures"),
    argument("model", "a published model"),
    *OUTPUT_ARGS,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Classify samples with a published crop model."""
    publish_or_show(
        classify(read_table(spark, args.samples), Table(spark, args.model)), args
    )


@commands.add(
    argument("name", "the job", choices=QUERIES, metavar="name"),
    argument("data_dir", "the folder of input tables"),
    argument("--today", "for jobs that depend on the date", type=date.fromisoformat),
    WEATHER_URL_ARG,
    *MODEL_ARGS,
    *OUTPUT_ARGS,
    epilog=_list_jobs(),
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the jobs listed below on a directory of input tables."""
    query = QUERIES[args.name]
    options = {
        "today": args.today,
        "weather": args.weather_url and _create_weather_service(args),
        "model": (args.model or args.model_url) and _model(args),
    }
    query_kwargs = {name: value for name, value in options.items() if value}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    publish_or_show(query(spark, args.data_dir, **query_kwargs), args)
