"""Star catalogue analytics: neighbour searches, field statistics, atlas pages and imputation."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.jobs.publish import write_atlas, write_model_results
from zenithal.operators.joins import spread
from zenithal.plans import atlas, companions, exports, fields, learning
from zenithal.progress import RunLog
from zenithal.queries.sky import SkyDataset
from zenithal.workspace import new_staging_path

FINDER_MAGNITUDE = 4.0


def close_star_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of stars at most 5 arcseconds apart, to be marked as double stars."""
    return companions.find_close_pairs(SkyDataset(spark, data_dir).stars())


def blended_star_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each connected group of close stars into one symbol with their combined brightness."""
    return companions.merge_blended_stars(SkyDataset(spark, data_dir).stars())


def field_guide_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten brightest stars without a close companion in each field."""
    return companions.select_guide_stars(SkyDataset(spark, data_dir).stars("field_id"))


def comoving_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find star clusters using density-based clustering on position and proper motion."""
    return companions.find_comoving_clusters(SkyDataset(spark, data_dir).stars())


def crossmatch_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each exported star to the nearest catalogue star within 2 arcseconds.

    The result also flags whether both records identify the same star.
    """
    sky = SkyDataset(spark, data_dir)
    exported_stars = exports.exported_stars(
        exports.parse_export_lines(spread(sky.star_exports, "file_id"))
    )
    return companions.crossmatch(exported_stars, sky.stars())


def finder_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a finder chart of all stars within 3 degrees of each bright star."""
    sky = SkyDataset(spark, data_dir)
    return companions.finder_points(sky.bright_stars(FINDER_MAGNITUDE), sky.stars())


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per field, the rows dropped by cleaning and the stars missing values charts need."""
    return fields.build_quality_report(SkyDataset(spark, data_dir).star_catalog)


def fit_field_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit star counts against magnitude in each field, to predict chart density."""
    return fields.fit_star_counts(SkyDataset(spark, data_dir).stars("field_id"))


def thin_star_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 stars per field and include their weights, for quick preview charts."""
    return fields.sample_stars_by_field(SkyDataset(spark, data_dir).stars("field_id"))


def adaptive_atlas_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stars in atlas pages of at most 200 stars and return the page index."""
    return atlas.build_page_index(
        write_atlas(
            SkyDataset(spark, data_dir).stars(), new_staging_path(spark, "atlas")
        )
    )


def learn_missing_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and held-out star magnitudes, and write the results with a report."""
    stars = SkyDataset(spark, data_dir).stars(*learning.EXTRA_INPUTS)
    return write_model_results(
        learning.learn_magnitudes(stars), new_staging_path(spark, "model"), RunLog()
    )


def learn_spectral_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing and held-out spectral classes, and write the results with a report."""
    stars = SkyDataset(spark, data_dir).stars(*learning.EXTRA_INPUTS)
    model_results = learning.learn_spectral_classes(stars)
    return write_model_results(
        model_results, new_staging_path(spark, "model"), RunLog()
    )
