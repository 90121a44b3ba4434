"""Render printable chart sheets as SVG.

SVG elements are generated on the executors. Stars are first aggregated per pixel, so the size of
a sheet depends on its resolution rather than on the size of the catalogue.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from zenithal.functions.brightness import FLUX, flux_to_magnitude
from zenithal.functions.formulas import select_columns, clamp, derive_columns, double
from zenithal.functions.projection import above_horizon, chart_cell
from zenithal.plans import shapes
from zenithal.plans.clipping import clip_strokes_to_horizon
from zenithal.plans.cultures import LABEL_COLUMNS
from zenithal.plans.figure_labels import LETTER_HEIGHT

# Chart width and height. Sheet coordinates are in pixels, measured from the top left corner.
CHART_PIXELS = 1600
RADIUS = CHART_PIXELS // 2
MARGIN = CHART_PIXELS // 16
WIDTH = CHART_PIXELS + 2 * MARGIN
HEIGHT = int(WIDTH * 2**0.5)

# Used to render stars with a null magnitude.
DEFAULT_MAGNITUDE = 12

# Layer z-order: later layers are drawn on top of earlier ones.
OPENING, FAINT_STARS, BOUNDARIES, FIGURES, BRIGHT_STARS, NAMES, CLOSING = range(7)

_SVG_HEADER = """<svg xmlns="http://www.w3.org/2000/svg" width="{width_mm}mm" height="{height_mm}mm"
 viewBox="-{margin} -{margin} {width} {height}">
<style>
text {{ font-family: {style.font}; fill: {style.lettering}; text-anchor: middle }}
path {{ fill: none; stroke-linecap: round; stroke-linejoin: round }}
.faint {{ stroke: {style.stars}; stroke-width: 0.9 }}
.star {{ fill: {style.stars}; stroke: {style.sky}; stroke-width: 0.6 }}
.boundary {{ stroke: {style.boundaries}; stroke-width: 0.9; clip-path: url(#horizon) }}
.figure {{ stroke: {style.figures}; stroke-width: 1.4 }}
.name {{ fill: {style.names}; font-size: {name_size}px; dominant-baseline: central }}
.compass {{ font-size: 40px; dominant-baseline: central }}
</style>
<clipPath id="horizon"><circle cx="{radius}" cy="{radius}" r="{radius}"/></clipPath>
<rect x="-{margin}" y="-{margin}" width="{width}" height="{height}" fill="{style.paper}"/>
<circle cx="{radius}" cy="{radius}" r="{radius}" fill="{style.sky}"/>
<text class="compass" x="{radius}" y="-{gap}">N</text>
<text class="compass" x="-{gap}" y="{radius}">E</text>
<text class="compass" x="{radius}" y="{far}">S</text>
<text class="compass" x="{far}" y="{radius}">W</text>"""


@dataclass(frozen=True)
class SheetStyle:
    """Style settings for a sheet. The default width matches A2 paper."""

    width_mm: int = 420
    disc_magnitude: float = 6.5
    font: str = "Helvetica, Arial, sans-serif"
    paper: str = "#ffffff"
    lettering: str = "#10203c"
    sky: str = "#0b1630"
    stars: str = "#fffbea"
    figures: str = "#7fb2e5"
    boundaries: str = "#4a5a80"
    names: str = "#f0c878"

    def opening(self) -> str:
        """Return the SVG header: CSS rules, page and sky backgrounds, and compass labels."""
        return _SVG_HEADER.format(
            style=self,
            width_mm=self.width_mm,
            height_mm=round(self.width_mm * HEIGHT / WIDTH),
            width=WIDTH,
            height=HEIGHT,
            margin=MARGIN,
            radius=RADIUS,
            gap=MARGIN // 2,
            far=CHART_PIXELS + MARGIN // 2,
            name_size=round(LETTER_HEIGHT * RADIUS, 1),
        )


def compose_sheets(
    observations: DataFrame,
    points: DataFrame,
    figures: DataFrame,
    border_vertices: DataFrame,
    labels: DataFrame,
    style: SheetStyle,
) -> DataFrame:
    """Return one SVG document (`text`) per accepted observation, with rendered feature counts."""
    layers = [
        _to_svg_elements(
            observations.withColumn("opening", lit(style.opening())), OPENING, "opening"
        ),
        _render_stars(points, style),
        _render_boundaries(border_vertices),
        _render_figures(figures),
        _render_labels(labels),
        _render_captions(observations),
    ]
    z_orders_by_metric = {
        "n_stars": (FAINT_STARS, BRIGHT_STARS),
        "n_strokes": (FIGURES,),
        "n_boundaries": (BOUNDARIES,),
        "n_names": (NAMES,),
    }
    sheets = reduce(DataFrame.unionByName, layers).groupBy("obs_id")
    return sheets.agg(
        *(
            expr(
                f"sum(IF(depth IN ({', '.join(map(str, z_orders))}), n_shown, 0)) AS {metric}"
            )
            for metric, z_orders in z_orders_by_metric.items()
        ),
        expr(
            r"array_join(sort_array(collect_list((depth, markup))).markup, '\n') AS text"
        ),
    )


def _to_svg_elements(
    df: DataFrame, z_order: int | str, markup: str, n_shown: str = "1L"
) -> DataFrame:
    return select_columns(
        df, "obs_id", depth=str(z_order), markup=markup, n_shown=n_shown
    )


def _to_svg_x(x: str) -> str:
    return f"rint(({x} + 1) * {RADIUS * 10}) / 10"


def _to_svg_y(y: str) -> str:
    return f"rint((1 - {y}) * {RADIUS * 10}) / 10"


def _render_stars(points: DataFrame, style: SheetStyle) -> DataFrame:
    """Render bright pixels as discs, and faint pixels as one path per shade and row."""
    column, row = chart_cell(CHART_PIXELS)
    clamped = derive_columns(
        points, magnitude=clamp(f"coalesce(magnitude, {DEFAULT_MAGNITUDE})", -5, 30)
    )
    by_pixel = derive_columns(clamped, dot_x=column, dot_y=row, flux=FLUX).groupBy(
        "obs_id", "dot_x", "dot_y"
    )
    pixels = by_pixel.agg(
        count("*").alias("n_stars"),
        expr(
            f"{double(style.disc_magnitude)} - ({flux_to_magnitude('sum(flux)')}) AS excess"
        ),
        *(expr(f"sum({axis} * flux) / sum(flux) AS {axis}") for axis in "xy"),
    )
    disc = f"""concat('<circle class="star" cx="', {_to_svg_x("x")}, '" cy="', {_to_svg_y("y")},
                      '" r="', rint(13 * pow(1.3D, least(excess, 9))) / 10, '"/>')"""
    fragments = derive_columns(
        pixels,
        shade=f"IF(excess < 0, int({clamp('ceil(8 + excess)', 2, 8)}), NULL)",
        piece=f"IF(shade IS NULL, {disc}, concat('M', dot_x, '.5 ', dot_y, '.5h0'))",
    )
    pixel_rows = fragments.groupBy("obs_id", "shade", "dot_y").agg(
        F.sum("n_stars").alias("n_stars"),
        expr("array_join(sort_array(collect_list(piece)), '') AS pieces"),
    )
    path = (
        """concat('<path class="faint" opacity="0.', shade, '" d="', pieces, '"/>')"""
    )
    z_order = f"IF(shade IS NULL, {BRIGHT_STARS}, {FAINT_STARS})"
    return _to_svg_elements(pixel_rows, z_order, f"coalesce({path}, pieces)", "n_stars")


def _render_boundaries(vertices: DataFrame) -> DataFrame:
    """Render outlines in chunks. With no fill, the ring around the nadir needs no special case."""
    svg_vertices = derive_columns(
        vertices,
        corner=f"concat({_to_svg_x('x')}, ' ', {_to_svg_y('y')})",
        stretch=f"vertex_order DIV {shapes.PIECE_VERTICES}",
    )
    chunks = svg_vertices.groupBy("obs_id", *LABEL_COLUMNS, "stretch").agg(
        expr("listagg(corner, 'L') WITHIN GROUP (ORDER BY vertex_order) AS corners"),
        expr(f"any({above_horizon()}) AS is_shown"),
    )
    paths = chunks.groupBy("obs_id", *LABEL_COLUMNS).agg(
        expr("listagg(corners, 'L') WITHIN GROUP (ORDER BY stretch) AS corners"),
        expr("any(is_shown) AS is_shown"),
    )
    outline = """concat('<path class="boundary" d="M', corners, '"/>')"""
    return _to_svg_elements(paths.filter("is_shown"), BOUNDARIES, outline)


def _render_figures(figures: DataFrame) -> DataFrame:
    stroke = f"""concat('<path class="figure" d="M', {_to_svg_x("x1")}, ' ', {_to_svg_y("y1")},
                        'L', {_to_svg_x("x2")}, ' ', {_to_svg_y("y2")}, '"/>')"""
    return _to_svg_elements(clip_strokes_to_horizon(figures, "obs_id"), FIGURES, stroke)


def _render_labels(labels: DataFrame) -> DataFrame:
    printable = r"regexp_replace(iau_name, r'[\p{Cntrl}\x{FFFE}\x{FFFF}]', ' ')"
    escaped = f"replace(replace(replace({printable}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    text = f"""concat('<text class="name" x="', {_to_svg_x("label_x")},
                      '" y="', {_to_svg_y("label_y")}, '">', {escaped}, '</text>')"""
    return _to_svg_elements(labels, NAMES, text)


def _render_captions(observations: DataFrame) -> DataFrame:
    caption = f"""format_string(
        '<text x="{RADIUS}" y="{CHART_PIXELS + 3 * MARGIN}" font-size="64">The sky at %s UTC</text>'
        '<text x="{RADIUS}" y="{CHART_PIXELS + 4 * MARGIN}" font-size="40">%.4f° %s, %.4f° %s</text></svg>',
        string(obs_utc),
        abs(latitude), IF(latitude < 0, 'S', 'N'), abs(longitude), IF(longitude < 0, 'W', 'E'))"""
    return _to_svg_elements(observations, CLOSING, caption)
