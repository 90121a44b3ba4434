"""Build, write and load the catalogue used to render all charts."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    explode,
    left,
    lit,
    regexp_replace,
)

from zenithal.concurrency import run_concurrently
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.operators.joins import LookupTable, spread
from zenithal.plans import layers, shapes, tallies
from zenithal.plans.boundaries import boundary_table, ring_points
from zenithal.plans.cultures import build_edge_table, rejected_cultures, stage_documents
from zenithal.plans.exports import (
    parse_export_lines,
    exported_stars,
    get_rejected_exports,
)
from zenithal.plans.stars import EPOCH_YEAR, clean_stars, filter_valid_positions
from zenithal.progress import DEFAULT_PROGRESS, ProgressLogger
from zenithal.sources import schemas
from zenithal.sources.readers import (
    DEFAULT_CULTURE_ID,
    ReadResult,
    SourceError,
    read_source_with_rejects,
)
from zenithal.sources.schemas import (
    BOUNDARIES,
    CATALOG_SCHEMAS,
    EDGES,
    EPHEMERIS,
    STARS,
)
from zenithal.sources.storage import (
    StagedWrite,
    ManifestCommit,
    is_complete,
    find_latest_version,
    get_committed_table_paths,
    replace_table,
)
from zenithal.sources.votable import read_votables
from zenithal.workspace import stage, temporary_staging

SOURCES = (
    schemas.STAR_CATALOG,
    schemas.BOUNDARY_POINTS,
    schemas.SKY_CULTURES,
    EPHEMERIS,
)

# Name of the ephemeris table under the ephemeris path.
SAMPLES = "samples"


@dataclass(frozen=True)
class CatalogSources:
    """Paths to the four raw inputs, in any format that `read_source_with_rejects` supports."""

    star_catalog: str
    boundary_points: str
    sky_cultures: str
    ephemeris: str
    culture_ids: Mapping[str, int] | None = None
    """Maps file name to culture ID, for cultures supplied as .json files."""
    standard_culture_id: int = DEFAULT_CULTURE_ID

    def open(self, spark: SparkSession, source: schemas.Source) -> ReadResult:
        """Read one input, validating its schema and applying `require_valid_rows`."""
        path = getattr(self, source.name)
        result = read_source_with_rejects(
            spark, path, source, self.culture_ids, self.standard_culture_id
        )
        require_valid_rows(result.rows, source)
        return result


@dataclass(frozen=True)
class Catalog:
    """The cleaned tables used to render charts."""

    stars: DataFrame
    boundaries: DataFrame
    edges: DataFrame
    ephemeris: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {
            STARS: self.stars,
            BOUNDARIES: self.boundaries,
            EDGES: self.edges,
            EPHEMERIS.name: self.ephemeris,
        }

    def figure_lookup(self) -> LookupTable:
        """Build a lookup table of all cultures' figures, reusable across charts."""
        return layers.figure_lookup(shapes.build_figure_shapes(self.edges, self.stars))

    def ring_lookup(self) -> LookupTable:
        """Build a lookup table of all cultures' named rings in chunks, reusable across charts."""
        return layers.build_ring_lookup(
            shapes.build_ring_chunks(self.boundaries, self.edges)
        )

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view named `<prefix><table name>`."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)

    def summary(self) -> DataFrame:
        """Return the row count, distinct key count and key range of each table."""
        key_columns = {
            STARS: "hip",
            BOUNDARIES: "id",
            EDGES: "id",
            EPHEMERIS.name: "day_no",
        }
        key_dfs = {
            name: select_columns(df, key=key_columns[name], n="1")
            for name, df in self.tables().items()
        }
        # Add a zero-count placeholder row per table so that empty tables appear in the summary.
        placeholders = self.stars.sparkSession.range(0, 1, 1, 1).select(
            explode(lit(list(key_dfs))), lit(None), lit(0)
        )
        grouped = (
            layers.union_tables(key_dfs, "table_name")
            .union(placeholders)
            .groupBy("table_name")
        )
        return grouped.agg(
            F.sum("n").alias("n_rows"),
            count_distinct("key").alias("n_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )


def require_valid_rows(raw: DataFrame, source: schemas.Source) -> DataFrame:
    """Return `raw`, or raise `SourceError` if a star or boundary source has no valid rows."""
    if source is schemas.STAR_CATALOG and filter_valid_positions(raw).isEmpty():
        raise SourceError("star_catalog holds no star with a position")
    if source is schemas.BOUNDARY_POINTS and ring_points(raw).isEmpty():
        raise SourceError("boundary_points holds no usable original point")
    return raw


@temporary_staging()
def build_catalog(
    spark: SparkSession,
    sources: CatalogSources,
    catalog_path: str,
    ephemeris_path: str,
    epoch_year: float = EPOCH_YEAR,
    progress: ProgressLogger = DEFAULT_PROGRESS,
) -> Catalog:
    """Clean and write the sources, replacing stars, boundaries and edges but never the ephemeris.

    All sources are validated before the first write, and the three tables share one
    `ManifestCommit`, so neither bad input nor an interrupted run corrupts the stored catalogue.
    Invalid culture documents and malformed lines are written to `<catalog_path>/quarantine`.
    """
    read_results = run_concurrently(
        spark, *(partial(sources.open, spark, s) for s in SOURCES)
    )
    stars, points, cultures, samples = (result.rows for result in read_results)
    with ManifestCommit(spark, catalog_path) as commit, StagedWrite(
        spark, catalog_path
    ) as quarantine:
        stages = {
            "catalog_stars": (
                lambda: commit.write(clean_stars(stars, epoch_year=epoch_year), STARS),
                partial(tallies.of_filter, stars),
            ),
            "catalog_boundaries": (
                lambda: commit.write(boundary_table(points, epoch_year), BOUNDARIES),
                partial(tallies.of_boundaries, points),
            ),
            "catalog_edges": (
                lambda: _stage_edges(
                    commit, quarantine, cultures, epoch_year, progress
                ),
                partial(tallies.of_edges, cultures),
            ),
            "cache_ephemeris": (
                lambda: store_ephemeris_once(samples, ephemeris_path),
                partial(tallies.of_ephemeris, samples),
            ),
        }
        tasks = (partial(progress.run, name, *steps) for name, steps in stages.items())
        *_, ephemeris = run_concurrently(spark, *tasks)
        for source, result in zip(SOURCES, read_results):
            if result.bad_lines is not None:
                name = f"quarantine/{source.name}_lines"
                progress.quarantined(
                    source.name, quarantine.write(result.bad_lines, name)
                )
    return Catalog(*map(commit.read, (STARS, BOUNDARIES, EDGES)), ephemeris)


def store_stars(
    raw: DataFrame, catalog_path: str, epoch_year: float = EPOCH_YEAR
) -> DataFrame:
    """Replace the stars table, or raise `SourceError` if no star has a valid position."""
    stars = clean_stars(
        require_valid_rows(raw, schemas.STAR_CATALOG), epoch_year=epoch_year
    )
    return _publish_tables(catalog_path, {STARS: stars})[STARS]


@temporary_staging()
def store_boundaries(
    raw: DataFrame, catalog_path: str, epoch_year: float = EPOCH_YEAR
) -> DataFrame:
    """Replace the boundaries table, or raise `SourceError` if there are no valid points."""
    boundaries = boundary_table(
        require_valid_rows(raw, schemas.BOUNDARY_POINTS), epoch_year
    )
    return _publish_tables(catalog_path, {BOUNDARIES: boundaries})[BOUNDARIES]


@temporary_staging()
def store_edges(
    raw: DataFrame, catalog_path: str, epoch_year: float = EPOCH_YEAR
) -> DataFrame:
    """Replace the edges table (figure vertices) and quarantine invalid documents."""
    spark = raw.sparkSession
    with ManifestCommit(spark, catalog_path) as commit, StagedWrite(
        spark, catalog_path
    ) as quarantine:
        return _stage_edges(commit, quarantine, raw, epoch_year, DEFAULT_PROGRESS)


def ingest_votables(
    spark: SparkSession,
    stars_path: str,
    boundaries_path: str,
    catalog_path: str,
    epoch_year: float = EPOCH_YEAR,
) -> dict[str, DataFrame]:
    """Replace stars and boundaries from VOTable files in one commit, and return the raw rows.

    Each path can be a file, directory or glob. All documents are read and validated before
    anything is written. Boundary row order defines the vertex order of each ring.
    """
    stars, points = run_concurrently(
        spark,
        partial(read_votables, spark, stars_path, schemas.STAR_CATALOG),
        partial(read_votables, spark, boundaries_path, schemas.BOUNDARY_POINTS),
    )
    indexed_points = require_valid_rows(
        derive_columns(points, src_pos="row_no"), schemas.BOUNDARY_POINTS
    )
    cleaned_stars = clean_stars(
        require_valid_rows(stars, schemas.STAR_CATALOG), epoch_year=epoch_year
    )
    with temporary_staging():
        _publish_tables(
            catalog_path,
            {
                STARS: cleaned_stars,
                BOUNDARIES: boundary_table(indexed_points, epoch_year),
            },
        )
    return {schemas.STAR_CATALOG.name: stars, schemas.BOUNDARY_POINTS.name: points}


def _publish_tables(
    catalog_path: str, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    with ManifestCommit(spark, catalog_path) as commit:
        writes = (partial(commit.write, df, name) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(spark, *writes)))


def _stage_edges(
    commit: ManifestCommit,
    quarantine: StagedWrite,
    raw: DataFrame,
    epoch_year: float,
    progress: ProgressLogger,
) -> DataFrame:
    documents = stage_documents(spread(raw, "culture_id"))
    edges, rejected = run_concurrently(
        raw.sparkSession,
        lambda: commit.write(build_edge_table(documents, epoch_year), EDGES),
        lambda: quarantine.write(
            rejected_cultures(documents), "quarantine/sky_cultures"
        ),
    )
    progress.quarantined(schemas.SKY_CULTURES.name, rejected)
    return edges


def store_ephemeris_once(ephemeris: DataFrame, path: str) -> DataFrame:
    """Write the ephemeris partitioned by body unless a complete copy exists, then read it back."""
    spark = ephemeris.sparkSession
    if not is_complete(spark, f"{path}/{SAMPLES}"):
        keyed_df = ephemeris.withColumn("folder", _body_partition_key(col("body")))
        replace_table(
            keyed_df.hint("rebalance", "folder"), path, SAMPLES, partition_by=["folder"]
        )
    return load_ephemeris(spark, path)


def load_ephemeris(
    spark: SparkSession, path: str, body: str | None = None
) -> DataFrame:
    """Load the stored ephemeris, optionally filtered to one body."""
    samples = _load_table(spark, path, SAMPLES, f"{EPHEMERIS.schema}, folder STRING")
    if body is not None:
        partition_filter = col("folder") == _body_partition_key(lit(body))
        samples = samples.filter(partition_filter & (col("body") == body))
    return samples.drop("folder")


def _body_partition_key(body: Column) -> Column:
    """Return a path-safe partition key. It is lossy, so the exact name stays in the data files."""
    return concat(lit("of_"), regexp_replace(left(body, lit(40)), "[^a-z0-9]", "_"))


def load_catalog(
    spark: SparkSession, catalog_path: str, ephemeris_path: str
) -> Catalog:
    """Load the output of `build_catalog` as of a single commit, using the declared schemas."""
    committed_paths = get_committed_table_paths(spark, catalog_path)
    stars, boundaries, edges = (
        _load_table(
            spark, catalog_path, name, CATALOG_SCHEMAS[name], committed_paths.get(name)
        )
        for name in (STARS, BOUNDARIES, EDGES)
    )
    return Catalog(stars, boundaries, edges, load_ephemeris(spark, ephemeris_path))


def _load_table(
    spark: SparkSession, home: str, name: str, schema: str, released: str | None = None
) -> DataFrame:
    path = released or find_latest_version(spark, home, name)
    if path is None:
        raise SourceError(
            f"{home}/{name} is absent or half-written; build the catalogue first"
        )
    return spark.read.schema(schema).parquet(path)


@temporary_staging()
def ingest_exports(exports: DataFrame, destination: str) -> DataFrame:
    """Write the latest values for each exported star, and quarantine invalid files and lines."""
    lines = stage(parse_export_lines(exports))
    replace_table(get_rejected_exports(lines), destination, "quarantine/star_exports")
    return replace_table(exported_stars(lines).drop("landed_at"), destination, STARS)
