"""Access to a folder of source tables and the cleaned DataFrames that most queries build on."""

from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from zenithal.concurrency import run_concurrently
from zenithal.functions.formulas import double
from zenithal.jobs.catalog import Catalog, CatalogSources
from zenithal.operators.joins import LookupTable, spread
from zenithal.plans import boundaries, cultures, frames, layers, shapes, visibility
from zenithal.plans.ring_index import RingIndex
from zenithal.plans.stars import clean_stars
from zenithal.sources import schemas
from zenithal.sources.readers import read_source
from zenithal.workspace import stage


def _lazy_table(source: schemas.Source) -> cached_property:
    return cached_property(lambda sky: read_source(sky.spark, sky.path(source), source))


class SkyDataset:
    """Source tables at `<folder>/<name>.parquet`, each loaded lazily on first access."""

    star_catalog = _lazy_table(schemas.STAR_CATALOG)
    star_revisions = _lazy_table(schemas.STAR_REVISIONS)
    star_exports = _lazy_table(schemas.STAR_EXPORTS)
    sky_cultures = _lazy_table(schemas.SKY_CULTURES)
    boundary_points = _lazy_table(schemas.BOUNDARY_POINTS)
    observations = _lazy_table(schemas.OBSERVATIONS)
    chart_requests = _lazy_table(schemas.CHART_REQUESTS)
    ephemeris = _lazy_table(schemas.EPHEMERIS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, source: schemas.Source) -> str:
        """Return the Parquet path of a source table."""
        return f"{self.folder}/{source.name}.parquet"

    def observed(self) -> Self:
        """Return a copy of this dataset filtered to the cultures referenced by observations."""
        filtered = copy(self)
        culture_ids = self.observations.select("culture_id")
        filtered.sky_cultures = stage(
            self.sky_cultures.join(culture_ids, "culture_id", "left_semi")
        )
        filtered.boundary_points = self.boundary_points.join(
            culture_ids, "culture_id", "left_semi"
        )
        return filtered

    def catalog_sources(self) -> CatalogSources:
        """Return the input paths for the catalogue job."""
        return CatalogSources(
            star_catalog=self.path(schemas.STAR_CATALOG),
            boundary_points=self.path(schemas.BOUNDARY_POINTS),
            sky_cultures=self.path(schemas.SKY_CULTURES),
            ephemeris=self.path(schemas.EPHEMERIS),
        )

    def stars(self, *extra_cols: str) -> DataFrame:
        """Return the cleaned stars, including any raw columns named in `extra_cols`."""
        return clean_stars(self.star_catalog, *extra_cols)

    def bright_stars(self, max_magnitude: float) -> DataFrame:
        """Return the cleaned stars with a magnitude of at most `max_magnitude`.

        Filtering on the raw column enables predicate pushdown.
        """
        bright_df = clean_stars(
            self.star_catalog.filter(f"vmag <= {double(max_magnitude)}")
        )
        return bright_df.filter("magnitude IS NOT NULL")

    def edges(self) -> DataFrame:
        """Return the figure vertices of all cultures."""
        return cultures.figure_vertices(spread(self.sky_cultures, "culture_id"))

    def ring_points(self) -> DataFrame:
        """Return the valid boundary points."""
        return boundaries.ring_points(self.boundary_points)

    def ring_vertices(self) -> DataFrame:
        """Return the vertices of all closed rings."""
        return boundaries.close_rings(self.ring_points())

    def full_ring_sides(self) -> DataFrame:
        """Return the sides of all full rings."""
        return boundaries.filter_full_rings(boundaries.ring_sides(self.ring_points()))

    def ring_index(self) -> RingIndex:
        """Build a spatial index of all full rings."""
        return RingIndex(self.full_ring_sides())

    def catalog(self) -> Catalog:
        """Build a catalogue directly from the sources, avoiding the cost of assigning global ids."""
        return Catalog(
            self.stars(), self.ring_vertices(), stage(self.edges()), self.ephemeris
        )

    def accepted_observations(self) -> DataFrame:
        """Return the observations that pass validation, with their parsed times."""
        return frames.filter_accepted(
            frames.validate_instants(self.observations, self.ephemeris)
        )

    def accepted_requests(self) -> DataFrame:
        """Return the deduplicated requests that pass validation, with their parsed times."""
        requests = frames.deduplicate_requests(self.chart_requests)
        return frames.filter_accepted(
            frames.validate_instants(requests, self.ephemeris)
        )

    def observation_frames(self, *extra_cols: str) -> DataFrame:
        """Build the chart frames of the accepted observations, retaining `extra_cols`."""
        return frames.build_chart_frames(
            self.accepted_observations(), "obs_id", *extra_cols
        )

    def catalog_and_frames(self) -> tuple[Catalog, DataFrame]:
        """Return the catalogue and chart frames needed to build the observations' three layers."""
        chart_frames = self.observation_frames("culture_id")
        return run_concurrently(
            self.spark, self.observed().catalog, lambda: stage(chart_frames)
        )

    def request_frames(self) -> DataFrame:
        """Materialize the chart frames of the accepted requests."""
        return frames.materialize_frames(
            self.accepted_requests(), "request_id", "culture_id"
        )

    def stars_above_horizon(self) -> DataFrame:
        """Project all stars onto each observation's chart and keep those above the horizon."""
        stars = spread(self.stars(), "hip")
        return layers.filter_above_horizon(
            layers.project_stars(stars, self.observation_frames(), "obs_id")
        )

    def star_lookup(self) -> LookupTable:
        """Build a lookup table of naked-eye stars for rendering."""
        bright_stars = self.bright_stars(visibility.NAKED_EYE_MAGNITUDE)
        return visibility.star_lookup(bright_stars, self.ephemeris)

    def figure_lookup(self) -> LookupTable:
        """Build a lookup table of all cultures' figures for rendering."""
        return layers.figure_lookup(
            shapes.build_figure_shapes(self.edges(), self.stars())
        )

    def ring_piece_lookup(self) -> LookupTable:
        """Build a lookup table of all cultures' named rings, split into bounded-length chunks."""
        return layers.build_ring_lookup(
            shapes.build_ring_chunks(self.ring_vertices(), self.edges())
        )

    def request_figures(self) -> DataFrame:
        """Build each figure's multi-line geometry for every requested chart."""
        figure_lookup, request_frames = run_concurrently(
            self.spark, self.figure_lookup, self.request_frames
        )
        return layers.build_figure_lines(figure_lookup, request_frames, "request_id")
