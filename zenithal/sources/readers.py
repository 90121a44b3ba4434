"""Read raw sources with their declared schemas from Parquet, delimited text, JSON or VOTable."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.operators.ordering import number_rows
from zenithal.sources.schemas import (
    BOUNDARY_POINTS,
    DEFAULT_CULTURE_ID,
    SKY_CULTURES,
    Source,
    SourceError,
)
from zenithal.sources.votable import read_votables

SEPARATORS = {"csv": ",", "tsv": "\t"}

# Parquet column types that are accepted and cast to the declared type.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "BIGINT": _INTEGER_TYPES,
    "DOUBLE": (*_INTEGER_TYPES, "float", "decimal"),
}


@dataclass(frozen=True)
class ReadResult:
    """A source's valid rows and, for delimited text, its malformed lines with reject reasons."""

    rows: DataFrame
    bad_lines: DataFrame | None = None


def read_source(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a source for callers without a quarantine, raising `SourceError` on a malformed line."""
    result = read_source_with_rejects(spark, path, source)
    if result.bad_lines is not None and (first_reject := result.bad_lines.first()):
        raise SourceError(f"{source.name} has a bad line: {first_reject.asDict()}")
    return result.rows


def read_source_with_rejects(
    spark: SparkSession,
    path: str,
    source: Source,
    culture_ids: Mapping[str, int] | None = None,
    standard_culture_id: int = DEFAULT_CULTURE_ID,
) -> ReadResult:
    """Read a file, folder or glob as `source`, failing fast on a schema mismatch.

    Paths ending in .csv or .tsv, with or without .gz, are read as delimited text with a header. Sky
    cultures may also be .json documents, one per file; for multiple files, `culture_ids` must map
    each file name, without its extension, to an ID. Paths ending in .vot or .xml are read as
    VOTable documents, where a malformed row raises an error. All other paths are read as Parquet.
    """
    extension = re.search(r"\.(csv|tsv|json|vot|xml)(\.gz)?\Z", path)
    if extension is None:
        return ReadResult(_read_parquet(spark, path, source))
    if extension[1] in SEPARATORS:
        return _read_delimited(spark, path, source, SEPARATORS[extension[1]])
    if extension[1] in ("vot", "xml"):
        votable_df = derive_columns(
            read_votables(spark, path, source), src_pos="row_no"
        )
        return ReadResult(votable_df.select(*source.columns))
    if source is not SKY_CULTURES:
        raise SourceError(f"{source.name} cannot be read from JSON documents: {path}")
    return ReadResult(
        _read_culture_documents(spark, path, culture_ids, standard_culture_id)
    )


def _read_parquet(spark: SparkSession, path: str, source: Source) -> DataFrame:
    stored_types = dict(spark.read.parquet(path).dtypes)
    column_map = _resolve_columns(list(stored_types), source)
    fields = []
    for name, dtype in source.columns.items():
        actual_type = (
            stored_types[column_map[name]] if name in column_map else dtype.lower()
        )
        # Spark's reader treats a zoned timestamp as UTC; a cast would use the session time zone.
        if actual_type == "void" or (actual_type, dtype) == (
            "timestamp",
            "TIMESTAMP_NTZ",
        ):
            actual_type = dtype.lower()
        if actual_type.split("(")[0] not in (
            dtype.lower(),
            *_COMPATIBLE_TYPES.get(dtype, ()),
        ):
            raise SourceError(
                f"{source.name} has {name} as {actual_type.upper()}, not {dtype}"
            )
        fields.append(f"`{column_map.get(name, name)}` {actual_type}")
    df = spark.read.schema(", ".join(fields)).parquet(path).toDF(*source.columns)
    cast_exprs = {
        name: f"cast({name} AS {dtype})" for name, dtype in source.columns.items()
    }
    return select_columns(df, **cast_exprs)


def _read_delimited(
    spark: SparkSession, path: str, source: Source, separator: str
) -> ReadResult:
    """Read delimited text with blanks as null. Reject lines with missing, extra or invalid fields."""
    options = {"sep": separator, "header": True, "comment": "#", "enforceSchema": False}
    # Disable column pruning: Spark detects a wrong field count only if it parses every field.
    reader = spark.read.options(
        **options, columnPruning=False, columnNameOfCorruptRecord="_uneven"
    )
    header_schema = reader.csv(path).schema
    headers = header_schema.fieldNames()
    df = reader.csv(path, schema=f"{header_schema.toDDL()}, _uneven STRING")
    df = derive_columns(df, _file="_metadata.file_path")
    if source is BOUNDARY_POINTS and "src_pos" not in headers:
        df = _with_line_numbers(df, "src_pos")

    defaults = {"culture_id": f"'{DEFAULT_CULTURE_ID}'"}
    column_map = _resolve_columns(
        df.columns, replace(source, optional=(*source.optional, *defaults))
    )
    fields = defaults | {name: f"`{raw_name}`" for name, raw_name in column_map.items()}
    cast_exprs = {}
    reject_cases = ["WHEN _uneven IS NOT NULL THEN 'wrong_field_count'"]
    for name, dtype in source.columns.items():
        field = fields.get(name, "NULL")
        cast_exprs[name] = f"try_cast({field} AS {dtype})"
        expects_value = "true" if name in source.filled else f"trim({field}) != ''"
        reject_cases.append(
            f"WHEN {expects_value} AND {cast_exprs[name]} IS NULL THEN 'bad_{name}'"
        )
    flagged_df = derive_columns(df, reject_reason=f"CASE {' '.join(reject_cases)} END")
    raw_line_expr = (
        f"array_join(array({', '.join(f'`{h}`' for h in headers)}), '{separator}', '')"
    )
    reject_exprs = {"file_path": "_file", "line": f"coalesce(_uneven, {raw_line_expr})"}
    return ReadResult(
        select_columns(flagged_df.filter("reject_reason IS NULL"), **cast_exprs),
        select_columns(
            flagged_df.filter("reject_reason IS NOT NULL"),
            "reject_reason",
            **reject_exprs,
        ),
    )


def _with_line_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a text scan in file order, regardless of input splits."""
    sort_keys = {
        "_block": "_metadata.file_block_start",
        "_line": "monotonically_increasing_id()",
    }
    return number_rows(
        derive_columns(df, **sort_keys), ["_file", *sort_keys], output_col
    )


def _read_culture_documents(
    spark: SparkSession,
    path: str,
    culture_ids: Mapping[str, int] | None,
    standard_id: int,
) -> DataFrame:
    """Read sky culture JSON files. IDs never depend on file order, which changes as files arrive."""
    docs_df = select_columns(
        spark.read.text(path, wholetext=True),
        culture_name=r"regexp_replace(_metadata.file_name, r'\.json(\.gz)?$', '')",
        doc_json="value",
    )
    docs_df = derive_columns(
        docs_df, culture_name="url_decode(replace(culture_name, '+', '%2B'))"
    )
    n_expected = len(culture_ids) if culture_ids else 1
    names = [name for (name,) in docs_df.select("culture_name").take(n_expected + 1)]
    ids = culture_ids or dict.fromkeys(names, DEFAULT_CULTURE_ID)
    if not names or len({ids[name] for name in names if name in ids}) < len(names):
        raise SourceError(
            f"sky_cultures needs documents with an id of their own each: {names}"
        )
    id_lookup = map_from_arrays(lit(list(ids)), lit(list(ids.values())))
    with_ids_df = docs_df.withColumn(
        "culture_id", id_lookup[col("culture_name")].cast("long")
    )
    cultures_df = with_ids_df.withColumn(
        "is_standard", col("culture_id") == standard_id
    )
    return cultures_df.select(*SKY_CULTURES.columns)


def _resolve_columns(file_columns: list[str], source: Source) -> dict[str, str]:
    """Map declared columns to their names in the file, raising if a required one is missing."""
    by_normalized_name = {name.strip().lower(): name for name in file_columns}
    column_map = {}
    for name in source.columns:
        for alias in (source.spellings.get(name, name), name):
            if alias.lower() in by_normalized_name:
                column_map[name] = by_normalized_name[alias.lower()]
    missing = [
        name
        for name in source.columns
        if name not in column_map and name not in source.optional
    ]
    if missing:
        raise SourceError(f"{source.name} lacks the columns {', '.join(missing)}")
    return column_map
