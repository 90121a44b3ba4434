"""Process catalogue revisions, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame

from zenithal.functions.formulas import select_columns, derive_columns, struct_expr
from zenithal.functions.times import micros_since_j2000
from zenithal.operators.ordering import lead, with_window_measures, lag, running_sum
from zenithal.operators.ranking import get_latest_records
from zenithal.plans.stars import HAS_POSITION, with_star_columns
from zenithal.sources.schemas import STAR_COLUMNS, STAR_VALUE_COLUMNS
from zenithal.workspace import stage

# A star's latest revision is the greatest by these columns. Arrival time is ignored.
REVISION_PRECEDENCE = ["revised_at", "revision_id"]

_IS_VALID_CHANGE_KIND = "change_kind IN ('upsert', 'delete')"


def clean_revisions(revisions: DataFrame) -> DataFrame:
    """Convert upserts and deletes to cleaned star rows. Upserts without a position are deletes."""
    return select_columns(
        with_star_columns(revisions.filter(_IS_VALID_CHANGE_KIND)),
        *STAR_COLUMNS,
        *REVISION_PRECEDENCE,
        is_deleted=f"change_kind = 'delete' OR {HAS_POSITION} IS NOT TRUE",
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each revised star."""
    return get_latest_records(clean_revisions(revisions), ["hip"], REVISION_PRECEDENCE)


def get_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return deduplicated revisions with an invalid `change_kind`, adding a `reject_reason`."""
    invalid = revisions.filter(f"({_IS_VALID_CHANGE_KIND}) IS NOT TRUE").dropDuplicates(
        ["revision_id"]
    )
    return derive_columns(invalid, reject_reason="'bad_change_kind'")


def detect_star_changes(stars: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Return the revisions that change `stars`, with `change_kind` added, removed or updated."""
    values = struct_expr(*STAR_VALUE_COLUMNS)
    existing = select_columns(
        stars.join(latest_revisions, "hip", "left_semi"), "hip", before=values
    )
    compared = derive_columns(
        latest_revisions.join(existing, "hip", "left"),
        change_kind=f"""CASE WHEN is_deleted THEN IF(before IS NULL, NULL, 'removed')
                             WHEN before IS NULL THEN 'added'
                             WHEN before != {values} THEN 'updated' END""",
    )
    return compared.filter("change_kind IS NOT NULL").drop("before")


def build_star_history(stars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every star. A null `valid_from` or `valid_to` is unbounded.

    No-op revisions create no version, and a delete only closes the current one.
    """
    values = struct_expr(*STAR_COLUMNS[1:])
    deduplicated = stage(
        get_latest_records(
            clean_revisions(revisions), ["hip", "revised_at"], ["revision_id"]
        )
    )
    revised_keys = deduplicated.select("hip").distinct()
    originals = select_columns(
        stars, "hip", valid_from="cast(NULL AS TIMESTAMP_NTZ)", state=values
    )
    state_expr = f"IF(is_deleted, NULL, {values})"
    updates = select_columns(
        deduplicated, "hip", valid_from="revised_at", state=state_expr
    )
    states = stage(
        originals.join(revised_keys, "hip", "left_semi").unionByName(updates)
    )

    sort_key = f"coalesce({micros_since_j2000('valid_from')}, {-(2**63)}L)"
    with_previous = with_window_measures(
        states, ["hip"], sort_key, before=lag("struct(state)")
    )
    changes = stage(with_previous.filter("NOT state <=> before.state").drop("before"))
    periods = with_window_measures(
        changes,
        ["hip"],
        sort_key,
        version_no=running_sum("int(state IS NOT NULL)"),
        valid_to=lead("valid_from"),
    )
    unrevised = derive_columns(
        originals.join(revised_keys, "hip", "left_anti"), version_no="1"
    )
    versions = periods.filter("state IS NOT NULL").unionByName(
        unrevised, allowMissingColumns=True
    )
    return versions.selectExpr(
        "hip", "int(version_no) AS version_no", "valid_from", "valid_to", "state.*"
    )
