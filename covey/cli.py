"""The command line: ``python -m covey JOB ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from covey.operators.descent import descent_search
from covey.operators.hierarchy import LINKAGES
from covey.operators.neighbours import exact_search
from covey.operators.pca import VARIANCE_CUT_OFF
from covey.operators.probing import probing_search
from covey.operators.silhouette import TOLERANCE
from covey.operators.tsne import MAX_STEPS, PERPLEXITY, SEED
from covey.plans.comparison import (
    DATASET_SETTINGS,
    Settings,
    compare_algorithms,
    compute_explained_variance,
)
from covey.plans.datasets import DATASETS, SALES, SENSOR, prepare_dataset
from covey.plans.deliveries import load_lines
from covey.plans.embedding import embed_sales
from covey.plans.model import Model
from covey.plans.own_table import Study, feed_output, load_undeclared, study_table
from covey.plans.periods import publish_state_periods
from covey.plans.runs import format_report
from covey.plans.segments import segment
from covey.plans.sweep import DEFAULT_GRID, Grid, sweep_parameters
from covey.plans.tuning import as_overrides, tune_datasets
from covey.plans.weekly_sales import build_product_weeks, refresh_segments
from covey.runtime import build_session
from covey.sources.delimited import read_feed, read_lines
from covey.sources.layouts import DELIVERY_LINES, FEEDS, RUN_LOG, SELLER_POSTS
from covey.sources.output import Output
from covey.sources.tables import CSV, PARQUET, Source, read_stream, read_table
from covey.streaming import models, tables

_MAX_DISPLAY_ROWS = 30

# The name under which a folder of CSV files without a declared layout is loaded.
_DEFAULT_FEED = "input"

# For each table that a stream keeps current: the layout it reads, the job, and the table's reader.
_STREAMS = {
    "sensor_gaps": (DELIVERY_LINES, tables.load_plant_deliveries, tables.sensor_gaps),
    "seller_statistics": (
        SELLER_POSTS,
        tables.track_seller_statistics,
        tables.seller_statistics,
    ),
    "run_results": (RUN_LOG, tables.track_run_results, tables.run_results),
    "variance_curve": (
        SALES.layout,
        partial(models.track_variance, SALES),
        models.variance_curve,
    ),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its main result."""
    options = _build_parser().parse_args(arguments)
    output = Output(build_session(options.master), options.output)
    options.job(options, output).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load(options: argparse.Namespace, output: Output) -> DataFrame:
    """Load CSV files into a typed table, and quarantine the lines that do not fit."""
    feed = next(feed for feed in FEEDS if feed.name == options.feed)
    return load_lines(read_feed(output.spark, options.input, feed), output)


def _infer(options: argparse.Namespace, output: Output) -> DataFrame:
    """Find the columns and types of CSV files with a header, load them, and quarantine the lines that do not fit."""
    lines = read_lines(output.spark, options.input).withColumn(
        "feed", lit(_DEFAULT_FEED)
    )
    return load_undeclared(lines, output).columns.drop("feed").orderBy("column_no")


def _study(options: argparse.Namespace, output: Output) -> DataFrame:
    """Run the comparison on a table or CSV files of any layout, taking the numeric columns as features."""
    if options.format == CSV:
        _infer(options, output)
        table = feed_output(output, _DEFAULT_FEED).read("rows")
        keys = [*options.keys, "file_id", "line_no"]
    else:
        table = output.spark.read.parquet(options.input)
        keys = options.keys
    study = Study(
        settings=Settings(**_get_settings_kwargs(Settings, options)),
        **_get_settings_kwargs(Study, options),
    )
    if (scores := study_table(table, keys, output, study)) is None:
        raise SystemExit("The input has no numeric column that varies.")
    return format_report(scores, []).orderBy("algorithm")


def _weeks(options: argparse.Namespace, output: Output) -> DataFrame:
    """Sum a Parquet log of sales into 52 weekly quantities per product and year."""
    sales = output.spark.read.parquet(options.input)
    return build_product_weeks(
        sales, output, options.product, options.sold_at, options.quantity
    )


def _refresh(options: argparse.Namespace, output: Output) -> DataFrame:
    """Bring the product segments up to date after deliveries, and show how many products moved."""
    stored, _ = _build_source(options).read(output.spark, SALES.layout)
    lines = read_table(output.spark, options.deliveries, DELIVERY_LINES)
    return refresh_segments(stored, lines, output).groupBy("movement").count()


def _periods(options: argparse.Namespace, output: Output) -> DataFrame:
    """Publish each plant's calendar of usual and abnormal periods."""
    days, _ = _build_source(options).read(output.spark, SENSOR.layout)
    return publish_state_periods(days.fillna({"plant_id": 0}), output).orderBy(
        "plant_id", "first_day"
    )


def _prepare(options: argparse.Namespace, output: Output) -> DataFrame:
    """Turn one dataset into a feature matrix scaled to [0, 1]."""
    return prepare_dataset(DATASETS[options.dataset], _build_source(options), output)


def _variance(options: argparse.Namespace, output: Output) -> DataFrame:
    """Show how much variance each principal component of each dataset explains."""
    curves = compute_explained_variance(
        output.spark, _build_sources(options), options.cut_off
    )
    return output.replace("variance", curves).orderBy("dataset", "component")


def _tune(options: argparse.Namespace, output: Output) -> DataFrame:
    """Choose each dataset's settings from its data."""
    return output.replace(
        "settings", tune_datasets(output.spark, _build_sources(options))
    )


def _compare(options: argparse.Namespace, output: Output) -> DataFrame:
    """Cluster each dataset with k-means, DBSCAN and agglomerative linkage, and score the runs."""
    overrides = (
        as_overrides(Output(output.spark, options.tuned).read("settings"))
        if options.tuned
        else {}
    )
    for dataset, setting, value in options.set:
        overrides.setdefault(dataset, {})[setting] = value
    scores = compare_algorithms(
        _build_sources(options), output, overrides, tolerance=options.tolerance
    )
    return format_report(scores, []).orderBy("algorithm", "run_label")


def _sweep(options: argparse.Namespace, output: Output) -> DataFrame:
    """Fit and score a grid of settings on one dataset."""
    grid = Grid(**_get_settings_kwargs(Grid, options))
    return sweep_parameters(
        _build_source(options), output, grid, DATASETS[options.dataset]
    ).orderBy("algorithm", "setting")


def _segment(options: argparse.Namespace, output: Output) -> DataFrame:
    """Split one dataset by k-means, and save the model."""
    dataset = DATASETS[options.dataset]
    settings = DATASET_SETTINGS[options.dataset]
    raw = dataset.load(_build_source(options), output)
    n_components = options.pca_components or settings.pca_components
    return segment(
        dataset, raw, output, n_components, options.k or settings.k, options.seed
    )


def _score(options: argparse.Namespace, output: Output) -> DataFrame:
    """Label new rows with a saved model."""
    model = Model.load(Output(output.spark, options.model))
    return output.replace(
        "scored",
        model.label(
            model.dataset.load(_build_source(options), output)
        ).withColumnRenamed("id", "row_id"),
    )


def _embed(options: argparse.Namespace, output: Output) -> DataFrame:
    """Lay products out on a flat t-SNE map."""
    search = {None: exact_search, "descent": descent_search, "probing": probing_search}[
        options.approximate
    ]
    placed = embed_sales(
        _build_source(options),
        output,
        options.perplexity,
        options.seed,
        options.max_steps,
        search,
    )
    return placed.select("row_id", "product_code", "x", "y")


def _stream(options: argparse.Namespace, output: Output) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in a folder, resuming where the last run stopped."""
    layout, start, result = _STREAMS[options.table]
    start(
        read_stream(output.spark, options.input, layout), output, options.interval
    ).awaitTermination()
    return result(output)


def _get_settings_kwargs(settings_class: type, options: argparse.Namespace) -> dict:
    return {
        field.name: getattr(options, field.name)
        for field in fields(settings_class)
        if field.name in options
    }


def _build_source(options: argparse.Namespace) -> Source:
    return Source(options.input, options.format, options.header)


def _build_sources(options: argparse.Namespace) -> dict[str, Source]:
    given = vars(options)
    sources = {
        name: Source(given[name], options.format, given[f"{name}_header"])
        for name in DATASETS
        if given[name]
    }
    if not sources:
        raise SystemExit(
            f"Give at least one of {', '.join(f'--{name}' for name in DATASETS)}."
        )
    return sources


def _override(text: str) -> tuple[str, str, int | float | str]:
    """``sales.k=3`` as dataset, setting and typed value."""
    target, _, value = text.partition("=")
    dataset, _, setting = target.partition(".")
    types = {
        field.name: int if field.default is None else type(field.default)
        for field in fields(Settings)
    }
    if dataset not in DATASETS or setting not in types:
        raise argparse.ArgumentTypeError(
            f"write DATASET.SETTING=VALUE, with a setting out of {', '.join(types)}"
        )
    return dataset, setting, types[setting](value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="covey", description="Cluster analysis of large tables on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    header_help = (
        "first line of the CSV files, if it spells the column names differently"
    )

    def command(job, inputs: Sequence[str] = ("input",)) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        sub.add_argument("--output", required=True, help="folder for the result tables")
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        if inputs:
            sub.add_argument("--format", choices=[PARQUET, CSV], default=PARQUET)
        for name in inputs:
            sub.add_argument(f"--{name}", required=len(inputs) == 1, metavar="PATH")
            sub.add_argument(
                "--header" if len(inputs) == 1 else f"--{name}-header",
                metavar="LINE",
                help=header_help,
            )
        return sub

    def add_tolerance(sub: argparse.ArgumentParser, default: float | None) -> None:
        sub.add_argument(
            "--tolerance",
            type=float,
            default=default,
            help="error of mean silhouettes; 0 is exact",
        )

    def add_cut_off(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--cut-off",
            type=float,
            default=VARIANCE_CUT_OFF,
            help="share of the variance that is enough",
        )

    sub = command(_load, inputs=())
    sub.add_argument("--input", required=True, metavar="PATH")
    sub.add_argument("--feed", required=True, choices=[feed.name for feed in FEEDS])

    command(_infer, inputs=()).add_argument("--input", required=True, metavar="PATH")

    sub = command(_study, inputs=())
    sub.add_argument("--input", required=True, metavar="PATH")
    sub.add_argument("--format", choices=[PARQUET, CSV], default=PARQUET)
    for name in ("--keys", "--leave-out", "--leave-out-prefixes"):
        sub.add_argument(name, nargs="*", default=[], metavar="NAME")
    sub.add_argument(
        "--n-components",
        type=int,
        help="components to keep, instead of those that reach the cut-off",
    )
    for name in ("k", "eps", "min_samples", "linkage", "restarts", "max_steps", "seed"):
        default = getattr(Study().settings, name)
        sub.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    add_cut_off(sub)
    add_tolerance(sub, None)

    sub = command(_weeks, inputs=())
    sub.add_argument("--input", required=True, metavar="PATH")
    for name in ("--product", "--sold-at", "--quantity"):
        sub.add_argument(name, required=True, metavar="COLUMN")

    command(_refresh).add_argument(
        "--deliveries", required=True, metavar="PATH", help="table of delivered lines"
    )
    command(_periods)
    command(_prepare).add_argument("--dataset", required=True, choices=DATASETS)
    add_cut_off(command(_variance, list(DATASETS)))
    command(_tune, list(DATASETS))

    sub = command(_compare, list(DATASETS))
    sub.add_argument(
        "--tuned",
        metavar="PATH",
        help="output folder of the tune job, to take settings from",
    )
    sub.add_argument(
        "--set",
        action="append",
        default=[],
        type=_override,
        metavar="DATASET.SETTING=VALUE",
    )
    add_tolerance(sub, TOLERANCE)

    sub = command(_sweep)
    sub.add_argument("--dataset", choices=DATASETS, default=SALES.name)
    sub.add_argument("--pca-components", type=int, default=DEFAULT_GRID.pca_components)
    sub.add_argument("--ks", type=int, nargs="*", default=DEFAULT_GRID.ks)
    sub.add_argument(
        "--eps-values", type=float, nargs="*", default=DEFAULT_GRID.eps_values
    )
    sub.add_argument(
        "--min-samples-values",
        type=int,
        nargs="*",
        default=DEFAULT_GRID.min_samples_values,
    )
    sub.add_argument(
        "--linkages", choices=LINKAGES, nargs="*", default=DEFAULT_GRID.linkages
    )
    sub.add_argument("--restarts", type=int, default=DEFAULT_GRID.restarts)
    sub.add_argument("--max-steps", type=int, default=DEFAULT_GRID.max_steps)
    sub.add_argument("--seed", type=int, default=DEFAULT_GRID.seed)
    add_cut_off(sub)
    add_tolerance(sub, TOLERANCE)

    sub = command(_segment)
    sub.add_argument("--dataset", choices=DATASETS, default=SALES.name)
    sub.add_argument("--pca-components", type=int)
    sub.add_argument("--k", type=int)
    sub.add_argument("--seed", type=int, default=0)

    command(_score).add_argument(
        "--model",
        required=True,
        metavar="PATH",
        help="output folder of the segment job",
    )

    sub = command(_embed)
    sub.add_argument("--perplexity", type=float, default=PERPLEXITY)
    sub.add_argument("--seed", type=int, default=SEED)
    sub.add_argument("--max-steps", "--steps", type=int, default=MAX_STEPS)
    sub.add_argument(
        "--approximate",
        nargs="?",
        const="descent",
        choices=["descent", "probing"],
        help="find neighbours approximately: by descent for the largest catalogues, by probing for middling ones",
    )

    sub = command(_stream, inputs=())
    sub.add_argument("--input", required=True, metavar="PATH")
    sub.add_argument("--table", required=True, choices=_STREAMS)
    sub.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    return parser
