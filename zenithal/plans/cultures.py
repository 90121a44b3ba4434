"""Validate sky-culture documents and flatten them into figure vertices.

A document is `{"constellations": [{"iau", "common_name": {"english"}, "lines": [[hip, ...]]}]}`.
It is parsed as VARIANT, the only type that distinguishes the star ID 4 from "4", 4.0 and true.
Its entries are then cast to typed structs, with null for every token that is not a 64-bit integer.

Each culture is one source row, so the size of that row bounds any group by culture or figure.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from zenithal.functions.documents import PARSED_DOCUMENT_TYPE, read_documents
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.operators.ordering import with_window_measures, running_sum
from zenithal.plans.stars import EPOCH_YEAR, with_epoch
from zenithal.workspace import stage

LABEL_COLUMNS = ["iau_abbreviation", "iau_name"]
FIGURE_KEY = ["culture_id", *LABEL_COLUMNS]

# Entry schema: the JSON path and required type of each field.
ENTRY_FIELDS = {
    "iau": ("$.iau", "string"),
    "english": ("$.common_name.english", "string"),
    "lines": ("$.lines", "array<array<variant>>"),
}

_STAR_NUMBER = (
    "IF(schema_of_variant(token) = 'BIGINT', try_cast(token AS BIGINT), NULL)"
)

_STATUS = """CASE
    WHEN NOT is_one_value THEN 'bad_json'
    WHEN entries IS NULL THEN 'no_constellations'
    WHEN exists(entries, entry -> entry.iau IS NULL OR entry.english IS NULL) THEN 'bad_label'
    WHEN exists(entries, entry -> entry.lines IS NULL OR exists(entry.lines, line -> line IS NULL))
        THEN 'bad_lines'
    ELSE 'ok' END"""

# The JSON parser ignores trailing content. To detect it, wrap the document in an array with a
# sentinel: the document is a single complete value only if the sentinel is the second element.
_SENTINEL_PARSE_EXPRS = {
    "seal": "xxhash64(doc_json)",
    "sealed": "try_parse_json(concat('[', doc_json, ',', seal, ']'))",
    "is_read": "try_variant_get(sealed, '$[1]', 'bigint') <=> seal",
}

# Spark rejects valid JSON only if VARIANT cannot represent it (e.g. duplicate keys) or it exceeds
# the parser's limits on name length, string length, nesting depth or number length.
_NEEDS_FALLBACK_PARSE = """json_array_length(concat('[', doc_json, ',0]')) = 2
    OR octet_length(doc_json) >= 50000
    OR length(doc_json) - length(translate(doc_json, '[{', '')) >= 999
    OR doc_json RLIKE '[0-9.eE+-]{999}'"""


def _extract_typed_field(path: str, data_type: str) -> str:
    """Build SQL to extract an `entry` field, or null on a type mismatch (7 is not cast to "7")."""
    value = f"try_variant_get(entry, '{path}', '{data_type}')"
    if data_type == "string":
        return f"IF(schema_of_variant(variant_get(entry, '{path}')) = 'STRING', {value}, NULL)"
    return f"transform({value}, line -> transform(line, token -> {_STAR_NUMBER}))"


def parse_cultures(cultures: DataFrame) -> DataFrame:
    """Add each document's typed `entries` and its `status`: 'ok' or the first validation error.

    The Python fallback UDF runs only if Spark's parser rejects a document that may still be valid.
    It receives only the rejected documents and is not subject to the parser's limits.
    """
    fields = ", ".join(
        f"{_extract_typed_field(*spec)} AS {name}"
        for name, spec in ENTRY_FIELDS.items()
    )
    parsed = derive_columns(
        cultures,
        **_SENTINEL_PARSE_EXPRS,
        read=f"""transform(try_variant_get(sealed, '$[0].constellations', 'array<variant>'),
                           entry -> struct({fields}))""",
    )
    fallback_type = from_arrow_type(PARSED_DOCUMENT_TYPE)
    skip_fallback = parsed.where(
        f"IF(is_read, false, {_NEEDS_FALLBACK_PARSE})"
    ).isEmpty()
    fallback_udf = arrow_udf(read_documents, fallback_type)
    fallback_result = (
        lit(None).cast(fallback_type) if skip_fallback else fallback_udf("unread")
    )
    fallback_input = derive_columns(
        parsed.drop("seal", "sealed"), unread="IF(is_read, NULL, doc_json)"
    )
    validated = derive_columns(
        fallback_input.withColumn("again", fallback_result),
        is_one_value="is_read OR again.is_json IS TRUE",
        entries="IF(is_read, read, again.entries)",
        status=_STATUS,
    )
    return validated.select(*cultures.columns, "entries", "status")


def stage_documents(cultures: DataFrame) -> DataFrame:
    """Parse documents once and stage them, keeping `entries` if valid and the raw text if not."""
    documents = derive_columns(
        parse_cultures(cultures),
        doc_json="IF(status = 'ok', NULL, doc_json)",
        entries="IF(status = 'ok', entries, NULL)",
    )
    star_tokens = "array_compact(flatten(flatten(entries.lines)))"
    return stage(derive_columns(documents, n_vertices=f"array_size({star_tokens})"))


def culture_report(cultures: DataFrame) -> DataFrame:
    """Report each document's status and, if it is valid, its entry, line and token counts."""
    flattened = derive_columns(
        parse_cultures(cultures),
        sound_entries="IF(status = 'ok', entries, NULL)",
        all_lines="flatten(sound_entries.lines)",
        n_star_tokens="bigint(array_size(array_compact(flatten(all_lines))))",
    )
    return select_columns(
        flattened,
        "culture_id",
        "status",
        n_entries="bigint(array_size(sound_entries))",
        n_lines="bigint(array_size(all_lines))",
        n_star_tokens="n_star_tokens",
        n_other_tokens="array_size(flatten(all_lines)) - n_star_tokens",
    )


def rejected_cultures(documents: DataFrame) -> DataFrame:
    """Return invalid documents from `stage_documents`, with their raw text and `reject_reason`."""
    invalid = documents.where("status != 'ok'").drop("entries", "n_vertices")
    return invalid.withColumnRenamed("status", "reject_reason")


def explode_entries(cultures: DataFrame) -> DataFrame:
    """Explode valid documents into one row per entry, with a zero-based `entry_pos`."""
    return (
        parse_cultures(cultures)
        .selectExpr(
            "culture_id",
            "posexplode(IF(status = 'ok', entries, NULL)) AS (entry_pos, e)",
        )
        .select("culture_id", "entry_pos", "e.*")
    )


def label_entries(entries: DataFrame) -> DataFrame:
    """Derive the stored label columns: the upper-case abbreviation and the English name."""
    labelled = derive_columns(
        entries, iau_abbreviation="upper(iau)", iau_name="english"
    )
    return labelled.drop("iau", "english")


def explode_tokens(entries: DataFrame) -> DataFrame:
    """Return one row per `token`. `segment` indexes an entry's lines, including empty ones."""
    lines = entries.selectExpr("*", "posexplode(lines) AS (segment, line)").drop(
        "lines"
    )
    return lines.selectExpr("*", "posexplode(line) AS (token_pos, token)").drop("line")


def filter_star_tokens(tokens: DataFrame) -> DataFrame:
    """Keep 64-bit JSON integer tokens as `hip`. Dropping a token does not split its line."""
    return tokens.where("token IS NOT NULL").withColumnRenamed("token", "hip")


def figure_vertices(cultures: DataFrame) -> DataFrame:
    """Return one row per figure vertex. `id` orders each line but is not yet globally unique."""
    vertices = filter_star_tokens(
        explode_tokens(label_entries(explode_entries(cultures)))
    )
    return derive_columns(vertices, id="shiftleft(bigint(entry_pos), 32) + token_pos")


def build_edge_table(documents: DataFrame, epoch_year: float = EPOCH_YEAR) -> DataFrame:
    """Flatten `stage_documents` output into vertices with consecutive IDs from 0.

    IDs follow culture and document order. They are assigned as each document is exploded, so
    vertices are never shuffled or sorted.
    """
    non_empty = documents.where("n_vertices > 0").select(
        "culture_id", "entries", "n_vertices"
    )
    totals = with_window_measures(
        non_empty, [], "culture_id", next_id=running_sum("n_vertices")
    )
    vertices = """flatten(transform(entries, (entry, entry_pos) ->
        flatten(transform(entry.lines, (line, segment) ->
            transform(array_compact(line), hip -> struct(entry_pos, segment, hip))))))"""
    numbered = totals.selectExpr(
        "*", f"posexplode({vertices}) AS (place, vertex)"
    ).selectExpr(
        "next_id - n_vertices + place AS id",
        "culture_id",
        *(
            f"entries[vertex.entry_pos].{label} AS {label}"
            for label in ("iau", "english")
        ),
        "vertex.*",
    )
    return with_epoch(
        label_entries(numbered).select("id", *FIGURE_KEY, "segment", "hip"), epoch_year
    )
