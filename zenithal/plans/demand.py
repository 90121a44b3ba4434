"""Usage metrics over accepted requests: duplicate charts, reach and popular locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.operators.joins import LookupTable
from zenithal.plans.frames import DUT1_SECONDS
from zenithal.workspace import stage

# Deduplication key: requests that match on all these non-null expressions are for the same chart.
# Adding zero normalizes -0.0 to 0.0.
CHART_KEY_EXPRS = {
    "chart_time": "obs_utc",
    "chart_latitude": "latitude + 0D",
    "chart_longitude": "IF(longitude = -180, 180, longitude + 0D)",
    "chart_dut1": f"{DUT1_SECONDS} + 0D",
    "has_culture": "culture_id IS NOT NULL",
    "chart_culture": "coalesce(culture_id, 0)",
}

# HyperLogLog sketches with 2 ** 15 registers count distinct values with a 0.6% standard error.
SKETCH_BITS = 15
WEEK_DAYS = 7


def find_duplicate_charts(requests: DataFrame) -> DataFrame:
    """Return each request's `chart_id` (the chart's lowest request ID) and that chart's count."""
    request_keys = stage(select_columns(requests, "request_id", **CHART_KEY_EXPRS))
    charts = request_keys.groupBy(*CHART_KEY_EXPRS).agg(
        F.min("request_id").alias("chart_id"), count("*").alias("n_requests")
    )
    matched = LookupTable(charts, list(CHART_KEY_EXPRS)).join(
        request_keys, "request_id"
    )
    return matched.select("request_id", "chart_id", "n_requests")


def estimate_daily_reach(requests: DataFrame) -> DataFrame:
    """Estimate distinct users and charts for each day with requests and for its trailing week.

    Requests are scanned once into daily HyperLogLog sketches, which are merged for weekly counts.
    """
    metrics = {
        "users": "user_id",
        "charts": f"xxhash64({', '.join(CHART_KEY_EXPRS.values())})",
    }
    daily = requests.groupBy(F.expr("date(requested_at) AS own_day")).agg(
        count("*").alias("n_requests"),
        *(
            F.expr(f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {name}")
            for name, expr in metrics.items()
        ),
    )
    exploded = derive_columns(
        daily, days_later=f"explode(sequence(0, {WEEK_DAYS - 1}))"
    )

    def select_same_day(value: str) -> str:
        return f"max(IF(days_later = 0, {value}, NULL))"

    weekly = exploded.groupBy(
        F.expr("date_add(own_day, days_later) AS request_day")
    ).agg(
        F.expr(f"{select_same_day('n_requests')} AS n_requests"),
        *(
            F.expr(f"{select_same_day(f'hll_sketch_estimate({name})')} AS day_{name}")
            for name in metrics
        ),
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS week_{name}")
            for name in metrics
        ),
    )
    return weekly.filter("n_requests IS NOT NULL")


def find_popular_locations(requests: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find the one-degree grid cells that account for at least `min_percent` of all requests.

    There are only 65,160 cells, so exact counts use no more memory than a sketch would.
    """
    cells = select_columns(
        requests,
        lat_cell="int(floor(latitude))",
        lon_cell="int(floor(IF(longitude = 180, -180, longitude)))",
    )
    cell_counts = stage(
        cells.groupBy(*cells.columns).agg(count("*").alias("n_requests"))
    )
    with_total = cell_counts.withColumn(
        "n_total", cell_counts.agg(F.sum("n_requests")).scalar()
    )
    return with_total.filter(f"100 * n_requests >= {double(min_percent)} * n_total")
