"""Statistics and samples per sky field (`field_id`), a key that may be heavily skewed.

Order statistics use counts per distinct magnitude, so no single task processes a whole field.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from zenithal.functions.formulas import INFINITY, select_columns, derive_columns
from zenithal.operators.ordering import group_sum, with_window_measures, running_sum
from zenithal.operators.ranking import top_k_with_counts
from zenithal.plans.stars import HAS_POSITION, normalize_measurements
from zenithal.workspace import stage

# Goodness of fit is meaningless with fewer points than this.
MIN_FIT_POINTS = 3


def build_quality_report(star_catalog: DataFrame) -> DataFrame:
    """Report rows dropped by cleaning, missing values and exact magnitude statistics per field."""
    flagged = derive_columns(
        normalize_measurements(star_catalog), is_kept=f"coalesce({HAS_POSITION}, false)"
    )
    count_conditions = {
        "n_rows": "true",
        "n_dropped": "NOT is_kept",
        "n_no_magnitude": "is_kept AND magnitude IS NULL",
        "n_no_motion": "is_kept AND (ra_mas_per_year IS NULL OR dec_mas_per_year IS NULL)",
        "n_no_parallax": "is_kept AND (parallax_mas > 0) IS NOT TRUE",
    }
    by_magnitude = derive_columns(
        flagged, level="IF(is_kept, magnitude, NULL)"
    ).groupBy("field_id", "level")
    histogram = by_magnitude.agg(
        count("level").alias("n_level"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
    )
    cumulative = with_window_measures(
        stage(histogram),
        ["field_id"],
        f"coalesce(level, {INFINITY})",
        n_so_far=running_sum("n_level"),
        n_measured=group_sum("n_level"),
    )
    lower_median = "min(IF(2 * n_so_far >= n_measured, level, NULL))"
    upper_median = "min(IF(2 * n_so_far > n_measured, level, NULL))"
    return cumulative.groupBy("field_id").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("level").alias("min_magnitude"),
        expr(f"{lower_median} / 2 + {upper_median} / 2 AS median_magnitude"),
        F.max("level").alias("max_magnitude"),
    )


def fit_star_counts(stars: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log10(cumulative star count) on magnitude per field."""
    valid_stars = stars.filter("field_id IS NOT NULL AND magnitude IS NOT NULL")
    histogram = stage(valid_stars.groupBy("field_id", "magnitude").count())
    cumulative = with_window_measures(
        histogram, ["field_id"], "magnitude", n_so_far=running_sum("count")
    )
    regression_funcs = {
        "slope": "regr_slope",
        "intercept": "regr_intercept",
        "r_squared": "regr_r2",
    }
    can_fit = f"count(*) >= {MIN_FIT_POINTS}"
    return cumulative.groupBy("field_id").agg(
        F.sum("count").alias("n_stars"),
        count("*").alias("n_points"),
        *(
            expr(f"IF({can_fit}, {func}(log10(n_so_far), magnitude), NULL) AS {name}")
            for name, func in regression_funcs.items()
        ),
    )


def sample_stars_by_field(
    stars: DataFrame, per_field: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_field` stars per field, with weights that sum to the field's star count.

    Sampling uses a hash of the star ID, so it is deterministic across row orders and retries.
    """
    stars = stars.select("hip", "field_id", "magnitude")
    sampled = top_k_with_counts(
        stars, ["field_id"], [f"xxhash64({seed}, hip)", "hip"], per_field
    )
    return select_columns(
        sampled, *stars.columns, sample_weight=f"n_rows / least(n_rows, {per_field})"
    )
