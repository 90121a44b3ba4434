"""Parse and validate delimited star exports, detecting the header and delimiter per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    filter_without_pushdown,
)
from zenithal.operators.ranking import get_latest_records
from zenithal.plans.stars import HAS_POSITION, with_star_columns
from zenithal.sources.schemas import STAR_CATALOG, STAR_COLUMNS, STAR_EXPORT_HEADERS

# Deduplication order: for each star, keep the line that sorts last by these columns.
LINE_PRECEDENCE = ["landed_at", "file_id", "line_no"]

STAR_ID_PATTERN = r"\A[0-9]{1,18}\z"
OPTIONAL_DECIMAL_PATTERN = r"\A([+-]?[0-9]+(\.[0-9]+)?)?\z"

_IS_CONTENT = "line != '' AND NOT startswith(line, '#')"


def parse_export_lines(exports: DataFrame) -> DataFrame:
    """Return one row per file (with a null `line_no`) and one per data line under a valid header.

    A file row holds its `header_fault`, if any. A line row holds either its `line_fault` and raw
    text, or its parsed values under the star catalogue's column names. All export reports and
    tables derive from this single pass over the text.
    """
    padded_lines = "IF(header_fault IS NULL, array_prepend(all_lines, ''), array(''))"
    lines = _with_headers(exports).selectExpr(
        "* EXCEPT (file_text, all_lines, header, headings)",
        f"posexplode({padded_lines}) AS (n, line)",
    )
    measurements = [name for name in STAR_EXPORT_HEADERS if name != "hip"]
    all_numeric = " AND ".join(
        f"{name}_text RLIKE r'{OPTIONAL_DECIMAL_PATTERN}'" for name in measurements
    )
    validated = derive_columns(
        lines.filter(f"n = 0 OR n > header_no AND {_IS_CONTENT}"),
        fields=_split_fields("line"),
        **{
            f"{name}_text": f"trim(get(fields, {name}_at))"
            for name in STAR_EXPORT_HEADERS
        },
        line_fault=f"""CASE
            WHEN n = 0 THEN NULL
            WHEN size(fields) != n_headings THEN 'bad_field_count'
            WHEN NOT hip_text RLIKE r'{STAR_ID_PATTERN}' THEN 'bad_star_number'
            WHEN NOT ({all_numeric}) THEN 'bad_measurement' END""",
    )
    return select_columns(
        validated,
        "file_id",
        "landed_at",
        "header_fault",
        "line_fault",
        line_no="bigint(nullif(n, 0))",
        line_text="IF(line_fault IS NOT NULL, line, NULL)",
        **{
            name: f"try_cast(IF(line_fault IS NULL, nullif({name}_text, ''), NULL)"
            f" AS {STAR_CATALOG.columns[name]})"
            for name in STAR_EXPORT_HEADERS
        },
    )


def _with_headers(exports: DataFrame) -> DataFrame:
    """Split each file into lines and find the index of each required column in its header."""
    headings_occur_once = " AND ".join(
        f"size(array_remove(headings, '{heading}')) = n_headings - 1"
        for heading in STAR_EXPORT_HEADERS.values()
    )
    return derive_columns(
        exports.select("file_id", "landed_at", "file_text"),
        all_lines=r"split(coalesce(file_text, ''), r'\r?\n')",
        header_no=f"int(array_position(transform(all_lines, line -> {_IS_CONTENT}), true))",
        header="get(all_lines, header_no - 1)",
        has_tabs=r"contains(header, '\t')",
        headings=f"transform({_split_fields('header')}, heading -> trim(heading))",
        n_headings="size(headings)",
        header_fault=f"CASE WHEN header_no = 0 THEN 'empty' WHEN NOT ({headings_occur_once})"
        " THEN 'bad_header' END",
        **{
            f"{name}_at": f"int(array_position(headings, '{heading}')) - 1"
            for name, heading in STAR_EXPORT_HEADERS.items()
        },
    )


def _split_fields(line: str) -> str:
    return rf"IF(has_tabs, split({line}, '\t'), split({line}, ','))"


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each file's status ('ok', 'no_rows', 'bad_header' or 'empty') and line counts."""
    line_counts = lines.groupBy("file_id", "header_fault").agg(
        expr("count(line_no) - count(line_fault) AS n_good"),
        count("line_fault").alias("n_bad"),
    )
    status = "coalesce(header_fault, IF(n_good = 0, 'no_rows', 'ok')) AS status"
    return line_counts.selectExpr("file_id", status, "n_good", "n_bad")


def get_rejected_exports(lines: DataFrame) -> DataFrame:
    """Return invalid lines and files with no valid rows (null `line_no`), with `reject_reason`."""
    rejected_lines = select_columns(
        lines.filter("line_fault IS NOT NULL"),
        "file_id",
        "line_no",
        "line_text",
        reject_reason="line_fault",
    )
    failed_files = build_file_report(lines).filter("status != 'ok'")
    rejected_files = select_columns(failed_files, "file_id", reject_reason="status")
    return rejected_lines.unionByName(rejected_files, allowMissingColumns=True)


def exported_stars(lines: DataFrame) -> DataFrame:
    """Return each star's latest valid record that has a position, cleaned and with its lineage."""
    stars = with_star_columns(filter_without_pushdown(lines, HAS_POSITION))
    return get_latest_records(
        stars.select(*STAR_COLUMNS, *LINE_PRECEDENCE), ["hip"], LINE_PRECEDENCE
    )
