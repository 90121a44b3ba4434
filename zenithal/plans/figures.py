"""Chart-independent analysis of constellation figures: data quality, shared stars and similarity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, sort_array

from zenithal.functions.astrometry import CATALOG_DIRECTION
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    struct_expr,
)
from zenithal.functions.times import day_number_to_date, day_number
from zenithal.functions.vectors import Vector, component_names
from zenithal.operators.components import connected_components
from zenithal.operators.joins import LookupTable, collect_as_literal, bloom_prefilter
from zenithal.operators.ranking import top_k
from zenithal.operators.routes import find_shortest_paths
from zenithal.plans.boundaries import RING_KEY, summarise_rings
from zenithal.plans.cultures import FIGURE_KEY
from zenithal.plans.ephemeris import POSITION, get_body_samples, get_positions_at_offset
from zenithal.plans.shapes import (
    MIN_LINE_VERTICES,
    build_segment_lines,
    get_figure_names,
    figure_stars,
)
from zenithal.plans.stars import HAS_POSITION
from zenithal.workspace import stage

# The lower-case Greek alphabet, in order.
GREEK_LETTERS = "αβγδεζηθικλμνξοπρστυφχψω"

_STAR_POSITION_STRUCT = struct_expr("hip", **CATALOG_DIRECTION)


def join_losses(edges: DataFrame, star_catalog: DataFrame) -> DataFrame:
    """Count the vertices and lines dropped per figure because of unknown or unpositioned stars.

    A bridge is an edge that exists only because the vertices between its endpoints were dropped.
    """
    position_flags = select_columns(
        star_catalog, "hip", has_position=f"coalesce({HAS_POSITION}, false)"
    )
    edges = stage(edges)
    star_lookup = LookupTable(bloom_prefilter(position_flags, edges, "hip"), ["hip"])
    joined = star_lookup.join(edges, "culture_id", "left").repartition(*FIGURE_KEY)
    line_window = f"PARTITION BY {', '.join(FIGURE_KEY)}, segment ORDER BY id"
    vertices = derive_columns(
        derive_columns(joined, survives="coalesce(has_position, false)"),
        starts_run=f"survives AND NOT lag(survives, 1, false) OVER ({line_window})",
    )
    line_stats = vertices.groupBy(*FIGURE_KEY, "segment").agg(
        count("*").alias("n_vertices"),
        expr("count_if(has_position IS NULL) AS n_unknown"),
        expr("count_if(NOT has_position) AS n_unpositioned"),
        lit(1).alias("n_lines"),
        expr(f"int(count_if(survives) < {MIN_LINE_VERTICES}) AS n_dropped_lines"),
        expr("greatest(count_if(starts_run) - 1, 0) AS n_bridges"),
    )
    count_columns = [name for name in line_stats.columns if name.startswith("n_")]
    return line_stats.groupBy(*FIGURE_KEY).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def find_name_mismatches(ring_points: DataFrame, edges: DataFrame) -> DataFrame:
    """Reconcile rings and figures by abbreviation, returning a match status and a suggested fix."""
    rings = select_columns(
        summarise_rings(ring_points), *RING_KEY, n_ring_vertices="n_vertices"
    )
    agg_exprs = [
        F.sum("n_figure_vertices").alias("n_figure_vertices"),
        count("*").alias("n_names"),
    ]
    figures = stage(get_figure_names(edges).groupBy(*RING_KEY).agg(*agg_exprs))
    reconciled = derive_columns(
        rings.join(figures, RING_KEY, "full").fillna(0),
        status="""CASE WHEN n_figure_vertices = 0 THEN 'no_figure'
                       WHEN n_ring_vertices = 0 THEN 'no_ring'
                       WHEN n_names > 1 THEN 'several_names' ELSE 'matched' END""",
        tidied=r"upper(regexp_replace(trim(iau_abbreviation), r'[0-9]+\z', ''))",
    )
    candidates = select_columns(
        figures, "culture_id", tidied="iau_abbreviation", is_offered="true"
    )
    return select_columns(
        reconciled.join(candidates, ["culture_id", "tidied"], "left"),
        *reconciled.drop("tidied").columns,
        suggestion="IF(status = 'no_figure' AND is_offered, tidied, NULL)",
    )


def assign_greek_labels(edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Label each figure's brightest stars with a Greek letter and the figure's abbreviation."""
    figures = figure_stars(edges, stars, struct_expr("magnitude", "hip"))
    stars_by_brightness = "filter(stars, star -> star.magnitude IS NOT NULL)"
    ranked = figures.selectExpr(
        *FIGURE_KEY,
        f"posexplode(slice({stars_by_brightness}, 1, {len(GREEK_LETTERS)})) AS (place, star)",
    )
    return select_columns(
        ranked,
        *FIGURE_KEY,
        star_rank="place + 1",
        hip="star.hip",
        star_label=f"concat(substr('{GREEK_LETTERS}', star_rank, 1), ' ', iau_abbreviation)",
    )


def find_best_viewing_days(
    edges: DataFrame, stars: DataFrame, ephemeris: DataFrame, year: int
) -> DataFrame:
    """Return the date and angle of each figure's greatest elongation from the Sun in `year`."""
    first_day = day_number(date(year, 1, 1))
    last_day = day_number(date(year, 12, 31))
    year_ephemeris = ephemeris.filter(f"day_no BETWEEN {first_day} AND {last_day}")
    earth = get_positions_at_offset(
        get_body_samples(year_ephemeris, "earth"), 0, "earth"
    )
    to_sun = POSITION - Vector.named("earth")
    sun = select_columns(
        get_body_samples(year_ephemeris, "sun").join(earth, "day_no"),
        "day_no",
        **(to_sun / to_sun.length()).columns("sun"),
    )
    daily_sun_directions = sort_array(
        collect_as_literal(sun.filter("sun_x IS NOT NULL"), most=366)
    )

    mean_direction = Vector.named("heading")
    direction_sum = Vector(
        *(
            f"aggregate(stars.{axis}, 0D, (sum, v) -> sum + v)"
            for axis in component_names("at")
        )
    )
    figures = select_columns(
        figure_stars(edges, stars, _STAR_POSITION_STRUCT),
        *FIGURE_KEY,
        **direction_sum.columns("total"),
        **Vector.named("total").mean_direction("size(stars)").columns("heading"),
    )
    with_best_day = derive_columns(
        figures.withColumn("days", daily_sun_directions),
        nearness=f"transform(days, day -> {mean_direction.dot(Vector.named('day.sun'))})",
        best="get(days, int(array_position(nearness, array_min(nearness))) - 1)",
    )
    return select_columns(
        with_best_day,
        *FIGURE_KEY,
        best_date=day_number_to_date("best.day_no"),
        elongation_degrees=mean_direction.degrees_to(Vector.named("best.sun")),
    )


def extract_figure_links(edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Return each figure's distinct pairs of consecutive stars (`hip_a` < `hip_b`) and their lengths."""
    lines = build_segment_lines(edges, stars, _STAR_POSITION_STRUCT)
    exploded = lines.selectExpr(
        *FIGURE_KEY, "line", "posexplode(slice(line, 2, size(line))) AS (n, b)"
    )
    links = select_columns(
        derive_columns(exploded, a="line[n]").filter("a.hip != b.hip"),
        *FIGURE_KEY,
        hip_a="least(a.hip, b.hip)",
        hip_b="greatest(a.hip, b.hip)",
        length_degrees=Vector.named("a.at").degrees_to(Vector.named("b.at")),
    )
    return links.distinct()


def compute_link_consensus(
    edges: DataFrame, stars: DataFrame, cultures: DataFrame
) -> DataFrame:
    """Count the figures and cultures that use each link, and flag links used by a standard culture."""
    link_columns = ["hip_a", "hip_b", "length_degrees"]
    culture_counts = (
        extract_figure_links(edges, stars).groupBy(*link_columns, "culture_id").count()
    )
    flagged = culture_counts.join(
        cultures.select("culture_id", "is_standard"), "culture_id"
    )
    return flagged.groupBy("hip_a", "hip_b").agg(
        F.sum("count").alias("n_figures"),
        count("*").alias("n_cultures"),
        expr("any(is_standard) AS in_standard"),
        F.max("length_degrees").alias("length_degrees"),
    )


def compute_hop_distances(
    edges: DataFrame, stars: DataFrame, start_magnitude: float = 2.0
) -> DataFrame:
    """Compute each linked star's shortest-path distance from a bright star, in hops and degrees."""
    grouped_links = extract_figure_links(edges, stars).groupBy(
        expr("hip_a AS a"), expr("hip_b AS b")
    )
    links = grouped_links.agg(
        F.max("length_degrees").alias("length"), F.min("culture_id").alias("district")
    )
    source_nodes = select_columns(
        stars.filter(f"magnitude <= {double(start_magnitude)}"), node="hip"
    )
    return find_shortest_paths(links, source_nodes).toDF(
        "hip", "n_hops", "route_degrees"
    )


def match_to_standard(
    edges: DataFrame, stars: DataFrame, cultures: DataFrame
) -> DataFrame:
    """Match each non-standard figure to the standard figure with the highest Jaccard similarity.

    Candidate pairs come from an equi-join on shared stars, which avoids a cross join.
    """
    culture_flags = cultures.select("culture_id", "is_standard")
    figures = stage(figure_stars(edges, stars).join(culture_flags, "culture_id"))
    members = select_columns(
        figures,
        *FIGURE_KEY,
        "is_standard",
        n_stars="size(stars)",
        hip="explode(stars.hip)",
    )
    match_key = ["match_culture_id", "match_abbreviation", "match_name"]
    standard = (
        members.filter("is_standard")
        .drop("is_standard")
        .toDF(*match_key, "n_match_stars", "hip")
    )
    candidates = LookupTable(standard, ["hip"]).join(
        members.filter("NOT is_standard"), "culture_id", "left"
    )
    figure_pairs = candidates.groupBy(
        *FIGURE_KEY, "n_stars", *match_key, "n_match_stars"
    )
    scored = derive_columns(
        figure_pairs.agg(count("match_culture_id").alias("n_shared")),
        similarity="n_shared / (n_stars + coalesce(n_match_stars, 0) - n_shared)",
    )
    best_matches = top_k(scored, FIGURE_KEY, ["-similarity", *match_key], 1)
    return best_matches.select(*FIGURE_KEY, *match_key, "n_shared", "similarity")


def find_connected_figures(edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Find each figure's connected component within its culture, linking figures that share a star."""
    figures = select_columns(figure_stars(edges, stars), *FIGURE_KEY, hips="stars.hip")
    figures = stage(derive_columns(figures, node="monotonically_increasing_id()"))
    # Link each figure to the first figure containing the same star to avoid generating all pairs.
    members = derive_columns(
        select_columns(figures, "culture_id", "node", hip="explode(hips)"),
        first_holder="min(node) OVER (PARTITION BY culture_id, hip)",
    )
    links = select_columns(members, a="node", b="first_holder", block="culture_id")
    grouped = figures.join(connected_components(links), "node").groupBy(
        "culture_id", "component"
    )
    components = grouped.agg(
        expr(f"collect_list({struct_expr(*FIGURE_KEY)}) AS figures"),
        expr("array_distinct(flatten(collect_list(hips))) AS hips"),
    )
    component_stats = select_columns(
        components,
        "figures",
        group_hip="array_min(hips)",
        n_figures="bigint(size(figures))",
        n_stars="bigint(size(hips))",
    )
    return component_stats.selectExpr(
        "inline(figures)", "group_hip", "n_figures", "n_stars"
    )
