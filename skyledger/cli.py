"""Collect, clean and analyse daily weather observations on Spark."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import dashboard, exports
from skyledger.operators.csv_lines import select_valid_rows, cast_csv_fields
from skyledger.plans import (
    analyse,
    clean,
    collect,
    corrections,
    publish,
    run,
    serve,
    store,
    vet,
)
from skyledger.plans.layout import OutputLayout
from skyledger.plans.load import MalformedInputError
from skyledger.queries.catalogue import discover_queries
from skyledger.results import RESULT_SPECS
from skyledger.rules import (
    DEFAULT_EXTREME_THRESHOLDS,
    VALID_RANGES,
    Bounds,
    ExtremeThresholds,
    Ranges,
)
from skyledger.schemas import MEASURES, OBSERVATIONS_SCHEMA, TEXT
from skyledger.session import build_session
from skyledger.sources.csv_files import csv_table, is_compressed, read_csv_fields
from skyledger.sources.datasets import ForeignFilesError, require_data_paths
from skyledger.sources.formats import CSV, JSON, PARQUET
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.json_results import export_result_files, read_results_json
from skyledger.streaming import ingest, monitoring, results
from skyledger.streaming.replay import watch_folder

logger = logging.getLogger(__name__)

Options = argparse.Namespace

FORMATS = {"parquet": PARQUET, "csv": CSV, "json": JSON}
STREAMING_JOBS = {
    "ingest-payloads": ingest.PayloadIngest,
    "clean-feed": ingest.CleanFeed,
    "latest-conditions": results.LatestConditions,
    "monthly-summary": results.MonthlySummary,
    "annual-results": results.AnnualResults,
    "extreme-alerts": monitoring.ExtremeAlerts,
    "rain-episodes": monitoring.RainEpisodes,
    "silent-stations": monitoring.SilentStations,
}
VIEWS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "cities": lambda result_dfs: dashboard.list_cities(result_dfs["city_avg_temp"]),
    "years": lambda result_dfs: dashboard.list_years(result_dfs["city_avg_temp"]),
    "overview": lambda result_dfs: dashboard.overview(
        *map(result_dfs.get, dashboard.OVERVIEW_RESULTS)
    ),
    "bundle": exports.result_bundle,
}
# Dashboard queries, keyed by result name and filter columns.
LOOKUPS = {
    ("city_avg_temp", "city"): dashboard.avg_temp_for_city,
    ("monthly_precipitation", "city", "year"): dashboard.precipitation_for_city_year,
    ("seasonal_comparison", "city"): dashboard.seasons_for_city,
}


class UsageError(ValueError):
    """Raised for an invalid combination of otherwise valid options."""


_EXPECTED_ERRORS = (
    FileNotFoundError,
    ForeignFilesError,
    MalformedInputError,
    publish.PublishError,
    UsageError,
)


def _build_layout(options: Options) -> OutputLayout:
    path_overrides = {"published": options.published} if options.published else {}
    return OutputLayout.under(options.root, **path_overrides)


def _build_ranges(options: Options) -> Ranges:
    return {**VALID_RANGES, **dict(options.range)}


def _build_extreme_thresholds(options: Options) -> ExtremeThresholds:
    return ExtremeThresholds(options.heat, options.cold, options.heavy_rain)


def _read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read raw Parquet or CSV rows. CSV fields stay strings for the cleaning step to parse."""
    if path.endswith(".csv"):
        return read_csv_fields(spark, path)
    return PARQUET.read(
        spark, OBSERVATIONS_SCHEMA, require_data_paths(spark, path, "raw rows")
    )


def _read_initial_table(spark: SparkSession, options: Options) -> DataFrame | None:
    return _read_raw_table(spark, options.initial) if options.initial else None


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        FORMATS[options.format].write(df, options.output)
    else:
        df.show(options.rows, truncate=False)


def _collect(spark: SparkSession, options: Options) -> collect.CollectReport:
    """Ingest observations for stations that are not yet in the raw table."""
    jobs = {
        "payloads": collect.collect_observations,
        "responses": collect.collect_responses,
    }
    stations, source_df = read_inputs(spark, options.data, "stations", options.source)
    layout = _build_layout(options)
    initial_df = _read_initial_table(spark, options)
    return jobs[options.source](
        stations, source_df, layout, initial_df, compress=not options.plain_csv
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill days missing from the raw table, including for cities already loaded."""
    stations, payloads = read_inputs(spark, options.data, "stations", "payloads")
    collect.backfill_missing_days(
        stations, payloads, csv_table(spark, _build_layout(options).raw)
    )


def _store_corrections(
    spark: SparkSession, options: Options
) -> corrections.UpsertReport:
    """Store the feed's corrections for subsequent clean, run, serve and vet commands to apply."""
    feed = read_input(spark, options.data, "observation_feed")
    return corrections.upsert_observations(feed, _build_layout(options).corrections)


def _merge(spark: SparkSession, options: Options) -> corrections.UpsertReport:
    """Upsert the feed into a standalone observations table."""
    feed = read_input(spark, options.data, "observation_feed")
    initial_df = _read_initial_table(spark, options)
    if initial_df is not None and initial_df.schema["date"].dataType == TEXT:
        initial_df = select_valid_rows(cast_csv_fields(initial_df), strict=True)
    return corrections.upsert_observations(feed, options.table, initial_df)


def _clean(spark: SparkSession, options: Options) -> clean.CleanReport:
    """Rebuild the clean CSV from the raw table or from other CSV files."""
    layout = _build_layout(options)
    raw_df = read_csv_fields(spark, options.csv or layout.raw)
    corrected_df = corrections.apply_stored_corrections(raw_df, layout.corrections)
    compress = is_compressed(spark, layout.raw)
    return clean.write_clean_csv(
        corrected_df, layout.clean, _build_ranges(options), compress
    )


def _publish(spark: SparkSession, options: Options) -> publish.PublishReport:
    """Overwrite the published Parquet dataset with the clean CSV data."""
    layout = _build_layout(options)
    source_path = options.csv or layout.clean
    return publish.publish_clean_csv(
        spark, dataclasses.replace(layout, clean=source_path)
    )


def _analyse(spark: SparkSession, options: Options) -> analyse.AnalysisReport:
    """Run all ten analyses on the published dataset or clean CSV files and save the results."""
    layout = _build_layout(options)
    thresholds = _build_extreme_thresholds(options)
    if options.csv:
        return analyse.run_all_analyses(
            spark, options.csv, layout.results, options.strict, thresholds
        )
    paths = require_data_paths(spark, layout.published, "published dataset")
    published_df = PARQUET.read(spark, OBSERVATIONS_SCHEMA, paths)
    return analyse.analyse(published_df, layout.results, extremes=thresholds)


def _store(spark: SparkSession, options: Options) -> store.StoreReport:
    """Upsert the saved results into the seven keyed tables."""
    layout = _build_layout(options)
    report = store.store_result_tables(
        spark, layout.results, layout.tables, options.drop_stale
    )
    if options.database:
        store.expose_result_tables(spark, layout.tables, options.database)
    return report


def _run(spark: SparkSession, options: Options) -> run.RunReport:
    """Run the full pipeline: collect, clean, publish, analyse and store."""
    stations, payloads = read_inputs(spark, options.data, "stations", "payloads")
    layout = _build_layout(options)
    initial_df = _read_initial_table(spark, options)
    rules = _build_ranges(options), _build_extreme_thresholds(options)
    compress = not options.plain_csv
    report = run.run_pipeline(
        stations, payloads, layout, initial_df, *rules, options.drop_stale, compress
    )
    if options.database and report.stored:
        store.expose_result_tables(spark, layout.tables, options.database)
    return report


def _serve(spark: SparkSession, options: Options) -> serve.ServeReport:
    """Recompute the results and tables from the observations and the stored corrections."""
    raw_df = read_input(spark, options.data, "observations")
    rules = _build_ranges(options), _build_extreme_thresholds(options)
    return serve.serve_results(raw_df, _build_layout(options), options.database, *rules)


def _validate(spark: SparkSession, options: Options) -> vet.ValidationReport:
    """Validate observations, keeping one reading per site and day and quarantining rejected rows."""
    layout = _build_layout(options)
    raw_df = read_input(spark, options.data, "observations")
    corrected_df = corrections.apply_stored_corrections(raw_df, layout.corrections)
    return vet.build_validated_dataset(corrected_df, layout, _build_ranges(options))


def _export(spark: SparkSession, options: Options) -> dict[str, int]:
    """Write each saved result as one JSON array file, replacing the previous export."""
    results_path = _build_layout(options).results
    require_data_paths(spark, results_path, "saved results")
    return export_result_files(read_results_json(spark, results_path), options.to)


def _show(spark: SparkSession, options: Options) -> None:
    """Print or export a saved result or derived view, optionally filtered by city or year."""
    result_dfs = read_results_json(spark, _build_layout(options).results)
    filter_options = {"city": options.city, "year": options.year}
    filters = {key: value for key, value in filter_options.items() if value is not None}
    if lookup := LOOKUPS.get((options.name, *filters)):
        return _write_or_show(lookup(result_dfs[options.name], **filters), options)
    view = VIEWS.get(options.name)
    df = view(result_dfs) if view else exports.sort_by_keys(result_dfs[options.name])
    for key, value in filters.items():
        if key not in df.columns:
            raise UsageError(f"{options.name} has no {key}")
        df = df.filter(F.col(key) == value)
    return _write_or_show(df, options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a directory of input tables and print or export the result."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job that reads Parquet files from a landing directory."""
    job_class = STREAMING_JOBS[options.name]
    lookup_dfs = []
    if job_class in (ingest.PayloadIngest, monitoring.ExtremeAlerts):
        if not options.data:
            raise UsageError(f"{options.name} needs --data for the stations")
        lookup_dfs.append(read_input(spark, options.data, "stations"))
    job = job_class(spark, options.table, *lookup_dfs, ranges=_build_ranges(options))
    stream = watch_folder(spark, options.landing, job.input_schema)
    job.start(stream, options.every).awaitTermination()


def _parse_field_range(text: str) -> tuple[str, Bounds]:
    field, _, bounds = text.partition("=")
    if field not in MEASURES:
        raise argparse.ArgumentTypeError(
            f"the field must be one of {', '.join(MEASURES)}"
        )
    low, high = bounds.split(":")
    return field, Bounds(float(low or "-inf"), float(high or "inf"))


_OPTIONS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--root": {
        "required": True,
        "help": "folder below which the batch jobs keep their outputs",
    },
    "--published": {"help": "location of the published dataset, if not below the root"},
    "--table": {"required": True, "help": "location of the job's output"},
    "--initial": {
        "help": "Parquet or *.csv rows that a table starts from if it is new"
    },
    "--plain-csv": {
        "action": "store_true",
        "help": "leave a new raw table uncompressed",
    },
    "--source": {"choices": ["payloads", "responses"], "default": "payloads"},
    "--csv": {"help": "read these CSV files instead of the previous job's output"},
    "--strict": {"action": "store_true", "help": "fail on a damaged CSV line"},
    "--database": {"help": "also expose the tables as views in this catalog database"},
    "--drop-stale": {
        "action": "store_true",
        "help": "remove stored keys that have no result now",
    },
    "--to": {"required": True, "help": "folder for the exported files"},
    "--range": {
        "type": _parse_field_range,
        "action": "append",
        "default": [],
        "metavar": "FIELD=LOW:HIGH",
        "help": "change or add a validity rule, like pressure=500:1100",
    },
    "--heat": {
        "type": float,
        "default": DEFAULT_EXTREME_THRESHOLDS.heat,
        "help": "highs above this are extreme",
    },
    "--cold": {
        "type": float,
        "default": DEFAULT_EXTREME_THRESHOLDS.cold,
        "help": "lows below this are extreme",
    },
    "--heavy-rain": {
        "type": float,
        "default": DEFAULT_EXTREME_THRESHOLDS.heavy_rain,
        "help": "in millimetres",
    },
    "--city": {"help": "keep only this city"},
    "--year": {"type": int, "help": "keep only this year"},
    "--output": {"help": "write all rows to this new folder instead of printing some"},
    "--format": {"choices": list(FORMATS), "default": "parquet"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--landing": {"required": True, "help": "folder to watch"},
    "--every": {
        "help": "keep running at this interval, like '1 minute', instead of catching up"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    layout_flags = ("--root", "--published")
    threshold_flags = ("--heat", "--cold", "--heavy-rain")
    store_flags = ("--database", "--drop-stale")
    output_flags = ("--output", "--format", "--rows")
    init_flags = ("--initial", "--plain-csv")
    add_command(
        "run",
        _run,
        "--data",
        *layout_flags,
        *init_flags,
        "--range",
        *threshold_flags,
        *store_flags,
    )
    add_command("collect", _collect, "--data", *layout_flags, *init_flags, "--source")
    add_command("backfill", _backfill, "--data", *layout_flags)
    add_command("clean", _clean, *layout_flags, "--csv", "--range")
    add_command("publish", _publish, *layout_flags, "--csv")
    add_command(
        "analyse", _analyse, *layout_flags, "--csv", "--strict", *threshold_flags
    )
    add_command("store", _store, *layout_flags, *store_flags)
    add_command("export", _export, *layout_flags, "--to")
    add_command("correct", _store_corrections, "--data", *layout_flags)
    add_command("merge", _merge, "--data", "--table", "--initial")
    add_command(
        "serve",
        _serve,
        "--data",
        *layout_flags,
        "--database",
        "--range",
        *threshold_flags,
    )
    add_command("vet", _validate, "--data", *layout_flags, "--range")
    show_parser = add_command(
        "show", _show, *layout_flags, "--city", "--year", *output_flags
    )
    show_parser.add_argument(
        "name", choices=[*RESULT_SPECS, *VIEWS], metavar="NAME", help="%(choices)s"
    )
    query_parser = add_command("query", _query, "--data", *output_flags)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    stream_parser = add_command(
        "stream", _stream, "--landing", "--table", "--every", "--range"
    )
    stream_parser.add_argument(
        "name", choices=list(STREAMING_JOBS), metavar="NAME", help="%(choices)s"
    )
    stream_parser.add_argument(
        "--data", help="folder of input tables, for jobs that need the stations"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its report (if any) as JSON, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        report = options.action(build_session(), options)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    if report is not None:
        print(json.dumps(report, default=dataclasses.asdict, ensure_ascii=False))
    return 0
