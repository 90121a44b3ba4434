"""Turn star catalogues into map-ready sky layers."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zenithal.jobs.catalog import (
    CatalogSources,
    build_catalog,
    ingest_votables,
    load_catalog,
)
from zenithal.jobs.daily_layers import DailyLayers
from zenithal.jobs.locate import locate_stars
from zenithal.jobs.logged_run import run_all_stages
from zenithal.jobs.observe import (
    ALL_LAYERS,
    LayerOptions,
    observe_sky,
    read_and_quarantine,
    read_window,
)
from zenithal.jobs.plot import plot_sheets
from zenithal.plans.frames import InvalidTimeOrPlace
from zenithal.plans.stars import EPOCH_YEAR
from zenithal.progress import RunLog
from zenithal.queries import all_queries
from zenithal.session import build_session
from zenithal.sources.files import exports_from_files
from zenithal.sources.readers import DEFAULT_CULTURE_ID, SourceError, read_source
from zenithal.sources.schemas import CHART_REQUESTS, OBSERVATIONS
from zenithal.streaming.requests import LayerStream
from zenithal.streaming.stars import ExportStream, RevisionStream
from zenithal.workspace import temporary_staging


@temporary_staging()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("zenithal").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (SourceError, InvalidTimeOrPlace) as fault:
        raise SystemExit(f"zenithal: {fault}") from fault


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the raw sources into the stored catalogue."""
    stored = options.catalog, options.ephemeris
    catalog = build_catalog(
        spark, _get_catalog_sources(options), *stored, options.epoch_year, RunLog()
    )
    catalog.summary().show(truncate=False)


def _votables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the catalogue's stars and boundaries from VOTable documents."""
    ingest_votables(spark, options.stars, options.boundaries, options.catalog)


def _observe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the star, figure and boundary layers for some times and places."""
    flags = (
        "ordered",
        "by_observation",
        "plain_parquet",
        "clustered",
        "repaired",
        "precise",
    )
    chosen = {flag: getattr(options, flag) for flag in flags}
    form = {"as_geojson": options.geojson, "gzipped": options.gzip}
    layout = LayerOptions(options.layers, **form, **chosen)
    observations, strict = _load_observations(spark, options)
    paths = options.catalog, options.ephemeris, options.output
    observe_sky(observations, *paths, layout, strict, RunLog())


def _window(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the features of one stored chart that meet a window."""
    wanted = options.layer, options.obs_id, options.bounds
    _write_or_show(read_window(spark, options.layers_path, *wanted), options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and observe in one go, and store what each stage read, kept and lost."""
    paths = options.catalog, options.ephemeris, options.output
    run_all_stages(
        spark, _get_catalog_sources(options), options.observations, *paths
    ).show(truncate=False)


def _plot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a printable SVG sheet for each of some times and places."""
    catalog = load_catalog(spark, options.catalog, options.ephemeris)
    observations, strict = _load_observations(spark, options)
    plot_sheets(observations, catalog, options.output, strict=strict).show(
        truncate=False
    )


def _locate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store which of a culture's constellations every star lies in."""
    locate_stars(spark, options.catalog, options.culture, options.output).show()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a stars table current from the delimited export files that land in a folder."""
    exports = exports_from_files(spark.readStream.text(options.exports, wholetext=True))
    ExportStream(spark, options.output).start(exports, options.every).awaitTermination()


def _revise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a revised copy of the catalogue's stars, from revisions that land in a folder."""
    catalog = load_catalog(spark, options.catalog, options.ephemeris)
    job = RevisionStream(catalog.stars, options.output)
    job.start(job.read_folder(options.revisions), options.every).awaitTermination()


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the figure and boundary layers of a request log by day, resuming if need be."""
    catalog = load_catalog(spark, options.catalog, options.ephemeris)
    log = read_and_quarantine(
        spark, options.requests, CHART_REQUESTS, options.output, RunLog()
    )
    DailyLayers(catalog, options.output).run(log)


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn requests into layers as their Parquet files land in a folder."""
    job = LayerStream(
        load_catalog(spark, options.catalog, options.ephemeris), options.output
    )
    job.start(job.read_folder(options.requests), options.every).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of source tables."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _get_catalog_sources(options: argparse.Namespace) -> CatalogSources:
    paths = options.stars, options.boundaries, options.cultures, options.positions
    ids = {name: int(number) for name, number in options.culture_id}
    return CatalogSources(*paths, ids, options.standard_culture)


def _load_observations(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, bool]:
    """The times and places, and whether an invalid one is an error, as a lone one always is."""
    if options.at is None:
        table = spark, options.observations, OBSERVATIONS
        if options.strict:
            return read_source(*table), True
        return read_and_quarantine(*table, options.output, RunLog()), False
    time, latitude, longitude = options.at
    row = (1, options.culture, time, float(latitude), float(longitude), None)
    return spark.createDataFrame([row], OBSERVATIONS.schema), True


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zenithal", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=command)
        return added

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--catalog", default="output/catalog", help="folder of the stored tables"
    )
    stored.add_argument(
        "--ephemeris", default="output/ephemeris", help="the stored ephemeris"
    )

    charts = argparse.ArgumentParser(add_help=False)
    wanted = charts.add_mutually_exclusive_group(required=True)
    wanted.add_argument(
        "--at", nargs=3, metavar=("UTC", "LATITUDE", "LONGITUDE"), help="one chart"
    )
    wanted.add_argument("--observations", help="a table of times and places")
    charts.add_argument(
        "--culture", type=int, default=DEFAULT_CULTURE_ID, help="goes with --at"
    )
    charts.add_argument(
        "--strict", action="store_true", help="fail on any invalid observation"
    )

    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--every", help='such as "1 minute"; without it, stop when caught up'
    )

    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument("--stars", required=True, help="Parquet, .csv, .tsv or .vot")
    raw.add_argument("--boundaries", required=True, help="Parquet, .csv, .tsv or .vot")
    raw.add_argument("--cultures", required=True, help="Parquet or .json")
    raw.add_argument(
        "--positions", required=True, help="daily positions of Earth and others"
    )
    raw.add_argument(
        "--culture-id",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "ID"),
        help="the id of the culture in NAME.json; needed for each of several documents",
    )
    raw.add_argument(
        "--standard-culture", type=int, default=DEFAULT_CULTURE_ID, metavar="ID"
    )

    add(_build, raw, stored).add_argument(
        "--epoch-year", type=float, default=EPOCH_YEAR
    )

    votables = add(_votables, stored)
    votables.add_argument("--stars", required=True, help="a file, folder or glob")
    votables.add_argument("--boundaries", required=True, help="a file, folder or glob")

    run = add(_run, raw, stored)
    run.add_argument(
        "--observations", required=True, help="a table of times and places"
    )
    run.add_argument("--output", default="output/layers")

    observe = add(_observe, stored, charts)
    observe.add_argument("--output", default="output/layers")
    observe.add_argument("--layers", nargs="+", choices=ALL_LAYERS, default=ALL_LAYERS)
    observe.add_argument(
        "--ordered", action="store_true", help="sort and number the features"
    )
    observe.add_argument(
        "--by-observation", action="store_true", help="a folder for each chart"
    )
    observe.add_argument(
        "--geojson", action="store_true", help="a line of GeoJSON per feature"
    )
    observe.add_argument(
        "--gzip", action="store_true", help="compress the GeoJSON files"
    )
    observe.add_argument(
        "--plain-parquet", action="store_true", help="write through Spark alone"
    )
    observe.add_argument(
        "--clustered", action="store_true", help="store for quick window reads"
    )
    observe.add_argument(
        "--repaired", action="store_true", help="boundaries as valid polygons"
    )
    observe.add_argument(
        "--precise", action="store_true", help="leap seconds and curved orbits"
    )

    window = add(_window)
    window.add_argument("layer", choices=ALL_LAYERS)
    window.add_argument("obs_id", type=int)
    window.add_argument("bounds", nargs=4, type=float, help="min_x min_y max_x max_y")
    window.add_argument(
        "--layers-path", default="output/layers", help="what `observe` wrote"
    )
    window.add_argument(
        "--output", help="a new folder for the result; without it, show a few rows"
    )

    add(_plot, stored, charts).add_argument("--output", default="output/sheets")

    locate = add(_locate, stored)
    locate.add_argument(
        "--culture", type=int, default=DEFAULT_CULTURE_ID, help="whose boundaries"
    )
    locate.add_argument("--output", default="output/located")

    daily = add(_daily, stored)
    daily.add_argument("requests", help="the log of chart requests")
    daily.add_argument("--output", default="output/daily")

    serve = add(_serve, stored, streamed)
    serve.add_argument("requests", help="the folder in which requests land")
    serve.add_argument("--output", default="output/served")

    ingest = add(_ingest, streamed)
    ingest.add_argument("exports", help="the folder in which export files land")
    ingest.add_argument("--output", default="output/exported")

    revise = add(_revise, stored, streamed)
    revise.add_argument("revisions", help="the folder in which revisions land")
    revise.add_argument("--output", default="output/revised")

    query = add(_query)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query.add_argument(
        "--output", help="a new folder for the result; without it, show a few rows"
    )
    return parser
