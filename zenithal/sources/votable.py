"""Read and write VOTable TABLEDATA documents, the XML format of astronomical data services.

Spark's XML source cannot read only a document's first table, match cells to the fields that each
document declares, or detect a truncated document. Tasks therefore stream the documents through a
strict parser, and Spark handles type casting and row numbering.

Large documents are split across tasks. Each task starts at the first candidate row tag after its
offset, and the previous task verifies that the tag really opens a row. If it does not (e.g. it is
in a comment or a later table), the previous task reads to the end and later splits are discarded.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    when,
)

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.operators.joins import LookupTable
from zenithal.operators.ordering import number_rows, with_window_measures, running_sum
from zenithal.session import register_module_by_value, get_task_count
from zenithal.sources.files import list_files, new_file, reach
from zenithal.sources.schemas import DEFAULT_CULTURE_ID, Source, SourceError
from zenithal.sources.storage import exists, qualify_path
from zenithal.workspace import stage

register_module_by_value(__name__)

# Maximum planned size of an input split, in bytes. Gzipped documents are not splittable.
PIECE_BYTES = 64 * 2**20

_CHUNK_BYTES = 2**20
_ROW_START = re.compile(rb"<(?:[\w.-]+:)?TR(?:\s[^<>]*)?(?<!/)>")

_DATATYPES = {
    "BIGINT": '"long"',
    "DOUBLE": '"double"',
    "STRING": '"unicodeChar" arraysize="*"',
}
_XML_HEADER = """<?xml version="1.0" encoding="UTF-8"?>
<VOTABLE version="1.4" xmlns="http://www.ivoa.net/xml/VOTable/v1.3">
<RESOURCE>
<TABLE name="{name}">
{fields}<DATA><TABLEDATA>
"""
_XML_FOOTER = "</TABLEDATA></DATA>\n</TABLE>\n</RESOURCE>\n</VOTABLE>\n"

# Escape carriage returns too, since XML parsers normalize them to line feeds.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def write_votables(rows: DataFrame, source: Source, output_dir: str) -> None:
    """Write a source to a new directory, sorted by its first column across files in name order.

    `src_pos` is implied by row order and is not written. Nulls, NaN and empty strings become empty
    cells, and invalid XML characters become U+FFFD. Empty input produces one document with no rows.
    """
    spark = rows.sparkSession
    sort_key = next(iter(source.columns))
    fields = _fields(source)
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists.")
    field_tags = "".join(
        f'<FIELD name="{source.spellings.get(name, name)}" datatype={_DATATYPES[kind]}/>\n'
        for name, kind in fields.items()
    )
    header = _XML_HEADER.format(name=source.name, fields=field_tags)
    write = partial(_write_document, qualify_path(spark, output_dir), header)
    cells = concat_ws(
        "</TD><TD>", *(_format_cell(name, kind) for name, kind in fields.items())
    )
    sorted_df = rows.repartitionByRange(
        get_task_count(spark), sort_key
    ).sortWithinPartitions(sort_key)
    lines_df = sorted_df.select(concat(lit("<TR><TD>"), cells, lit("</TD></TR>\n")))
    if not lines_df.mapInArrow(
        partial(_write_partition, write), "name STRING"
    ).collect():
        write("part-empty.vot", [])


def read_votables(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read each document's first table, adding a 1-based `row_no` across files in name order.

    `path` is a file, directory or glob. Fields are matched by name in each document. Missing
    optional fields, empty cells, NaN and a field's declared null value are read as null. Fails
    eagerly if a document is malformed, has no table, lacks a required field or has an invalid cell.
    """
    fields = _fields(source)
    spellings = {
        name: (source.spellings.get(name, name).lower(), name) for name in fields
    }
    defaults = dict.fromkeys(source.optional, "") | {
        "culture_id": str(DEFAULT_CULTURE_ID)
    }
    raw_fields_ddl = ", ".join(f"{name} STRING" for name in fields)
    schema = (
        f"piece BIGINT, line BIGINT, is_last BOOLEAN, fault STRING, {raw_fields_ddl}"
    )
    splits_df = _plan_splits(spark, path, source)
    partitioned_df = splits_df.repartitionById(
        get_task_count(spark), expr("int(piece)")
    )
    raw_df = partitioned_df.mapInArrow(
        partial(_read_splits, spellings, defaults), schema
    )

    cast_exprs = {
        f"typed_{name}": _cast_cell(name, kind) for name, kind in fields.items()
    }
    error_exprs = (
        rf"IF(typed_{name} IS NULL AND {name} RLIKE r'\S', 'has an unreadable {name}', NULL)"
        for name in fields
    )
    validated_df = derive_columns(
        derive_columns(raw_df, **cast_exprs),
        fault=f"coalesce(fault, {', '.join(error_exprs)})",
    )
    projection = {name: f"typed_{name}" for name in fields}
    projection |= {
        name: f"nanvl({projection[name]}, NULL)"
        for name in fields
        if fields[name] == "DOUBLE"
    }
    parsed_df = stage(
        select_columns(validated_df, "piece", "line", "is_last", "fault", **projection)
    )

    agg_exprs = "count(line) AS n", "max(is_last) AS is_last", "min(fault) AS fault"
    split_stats_df = splits_df.join(
        parsed_df.groupBy("piece").agg(*map(expr, agg_exprs)), "piece"
    )
    last_split_expr = "min(IF(is_last, piece, NULL)) OVER (PARTITION BY uri)"
    used_splits_df = stage(
        derive_columns(split_stats_df, last=last_split_expr).filter("piece <= last")
    )
    if (
        failed_split := used_splits_df.filter("fault IS NOT NULL")
        .orderBy("piece")
        .first()
    ):
        raise SourceError(f"{source.name}: {failed_split.path} {failed_split.fault}")
    totals_df = with_window_measures(
        used_splits_df.select("piece", "n"), [], "piece", so_far=running_sum("n")
    )
    joined_df = LookupTable(totals_df, ["piece"]).join(
        parsed_df.filter("line IS NOT NULL"), "line"
    )
    return joined_df.selectExpr("so_far - n + line AS row_no", *fields)


def _fields(source: Source) -> dict[str, str]:
    return {name: kind for name, kind in source.columns.items() if name != "src_pos"}


def _format_cell(name: str, kind: str) -> Column:
    text = col(name).cast("string")
    if kind == "DOUBLE":
        non_finite_cases = "WHEN 'NaN' THEN '' WHEN 'Infinity' THEN '+Inf' WHEN '-Infinity' THEN '-Inf'"
        is_finite = F.abs(name) < float("inf")
        text = when(is_finite, text).otherwise(
            expr(f"CASE string({name}) {non_finite_cases} END")
        )
    elif kind == "STRING":
        text = regexp_replace(make_valid_utf8(text), _INVALID_XML_CHARS, "\ufffd")
        for char, escaped in _ESCAPES.items():
            text = replace(text, lit(char), lit(escaped))
    return coalesce(text, lit(""))


def _cast_cell(name: str, kind: str) -> str:
    if kind != "BIGINT":
        return f"try_cast(nullif({name}, '') AS {kind})"
    is_hex = f"{name} LIKE '0x%' AND {name} RLIKE '^0x[0-9a-fA-F]{{1,16}}$'"
    return f"try_cast(IF({is_hex}, conv(substr({name}, 3), 16, -10), nullif({name}, '')) AS BIGINT)"


def _write_partition(
    write: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    name = f"part-{TaskContext.get().partitionId():07}.vot"
    write(name, ("".join(batch[0].to_pylist()) for batch in batches))
    yield pa.record_batch({"name": [name]})


def _write_document(target: str, head: str, name: str, rows: Iterable[str]) -> None:
    with new_file(target, name) as sink:
        for text in chain([head], rows, [_XML_FOOTER]):
            sink.write(text.encode())


def _plan_splits(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Return one row per split, with its `uri`, `start`, `stop` and sequential `piece` ID."""
    files_df = list_files(spark, path)
    n_files = len(files_df.inputFiles())
    # Spark's file scans skip zero-byte files.
    if not n_files or files_df.count() < n_files:
        raise SourceError(f"{source.name}: {path} holds an empty document, or none")
    split_size = f"IF(uri LIKE '%.gz', length, {PIECE_BYTES})"
    offsets_df = derive_columns(
        files_df, start=f"explode(sequence(0L, length - 1, {split_size}))"
    )
    splits_df = derive_columns(
        offsets_df,
        stop=f"IF(start + {split_size} < length, start + {split_size}, NULL)",
    )
    return number_rows(splits_df, ["path", "start"], "piece")


class _FirstTableParser:
    """Incremental XML parser that collects the `fields` and `rows` of a document's first table."""

    def __init__(self):
        self.fields = None
        self.rows = []
        self.n_rows_opened = 0
        self.first_row_at = None
        self._parser = expat.ParserCreate()
        self._text = []
        self._parser.buffer_text = True
        self._parser.SetReparseDeferralEnabled(False)
        self._parser.StartElementHandler, self._parser.EndElementHandler = (
            self._open,
            self._close,
        )
        self._depth, self._cells = 0, None

    def feed(self, content: bytes, is_last: bool = False) -> None:
        self._parser.Parse(content, is_last)

    def _open(self, tag: str, attributes: dict) -> None:
        name = tag.rpartition(":")[2]
        if not self._depth:
            if name == "TABLE" and self.fields is None:
                self.fields, self._depth = [], 1
            return
        self._depth += 1
        if name == "TD" and self._depth == 5:
            self._parser.CharacterDataHandler = self._text.append
        elif name == "TR" and self._depth == 4:
            self.first_row_at = self.first_row_at or self._parser.CurrentByteIndex
            self._cells, self.n_rows_opened = [], self.n_rows_opened + 1
        elif name == "FIELD" and self._depth == 2:
            self.fields.append({"name": attributes.get("name", ""), "is_open": True})
        elif name == "VALUES" and self.fields and self.fields[-1]["is_open"]:
            self.fields[-1]["null"] = attributes.get("null")
        elif (
            name in ("TR", "TD", "BINARY", "BINARY2", "FITS") or self._cells is not None
        ):
            raise ValueError(f"has {name} where only TABLEDATA rows are read")

    def _close(self, tag: str) -> None:
        depth, self._depth = self._depth, max(0, self._depth - 1)
        if self._cells is None:
            if depth == 2 and self.fields:
                self.fields[-1]["is_open"] = False
        elif depth == 5:
            self._parser.CharacterDataHandler = None
            self._cells.append("".join(self._text))
            self._text.clear()
        else:
            if len(self._cells) != len(self.fields):
                raise ValueError("has a row with too few or too many cells")
            self.rows.append(self._cells)
            self._cells = None

    def take_columns(self, spellings: dict, defaults: dict) -> dict[str, pa.Array]:
        """Drain the buffered rows and return an Arrow array for each requested column."""
        field_indices = {
            field["name"].strip().lower(): i for i, field in enumerate(self.fields)
        }
        rows, self.rows, columns = self.rows, [], {}
        for name, aliases in spellings.items():
            index = next(
                (field_indices[alias] for alias in aliases if alias in field_indices),
                None,
            )
            if index is None and name not in defaults:
                raise ValueError(f"lacks the field {name}")
            cells = (
                [defaults[name]] * len(rows)
                if index is None
                else [row[index] for row in rows]
            )
            columns[name] = cells = pa.array(cells, pa.string())
            if index is not None and (null_value := self.fields[index].get("null")):
                is_null = pc.equal(pc.ascii_trim_whitespace(cells), null_value)
                columns[name] = pc.if_else(is_null, "", cells)
        return columns


def _read_splits(
    spellings: dict, defaults: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's data rows, followed by a status row with a null `line`."""
    metadata_types = {
        "piece": pa.int64(),
        "line": pa.int64(),
        "is_last": pa.bool_(),
        "fault": pa.string(),
    }
    schema = pa.schema(metadata_types | dict.fromkeys(spellings, pa.string()))
    for split in (split for batch in batches for split in batch.to_pylist()):
        parser = _FirstTableParser()
        n_rows = 0
        status = {"piece": split["piece"], "is_last": True}
        try:
            for is_last in _feed_parser(
                parser, split["uri"], split["start"], split["stop"]
            ):
                status["is_last"], batch_size = is_last, len(parser.rows)
                if batch_size or is_last:
                    id_columns = np.full(
                        batch_size, split["piece"]
                    ), n_rows + 1 + np.arange(batch_size)
                    null_columns = pa.nulls(batch_size, pa.bool_()), pa.nulls(
                        batch_size, pa.string()
                    )
                    data_columns = parser.take_columns(spellings, defaults).values()
                    yield pa.record_batch(
                        [*id_columns, *null_columns, *data_columns], schema=schema
                    )
                    n_rows += batch_size
        except expat.ExpatError as error:
            status |= {
                "is_last": True,
                "fault": f"is malformed: {expat.ErrorString(error.code)}",
            }
        except ValueError as error:
            status |= {"is_last": True, "fault": str(error)}
        yield pa.RecordBatch.from_pylist([status], schema)


def _feed_parser(
    parser: _FirstTableParser, uri: str, start: int, stop: int | None
) -> Iterator[bool]:
    """Feed a split to the parser in chunks, yielding an end-of-document flag after each."""
    file_system, path = reach(uri)
    is_whole_file = not start and stop is None
    with (
        file_system.open_input_stream if is_whole_file else file_system.open_input_file
    )(path) as file:
        boundary_span = stop and _find_row_start(file, stop)
        if start:
            header_size = _find_first_row_offset(file)
            start_span = _find_row_start(file, start)
            if not header_size or not start_span:
                return
            parser.feed(file.read_at(header_size, 0))
            start = start_span[0]
        if not is_whole_file:
            file.seek(start)
        if boundary_span:
            for position in range(start, boundary_span[0], _CHUNK_BYTES):
                parser.feed(file.read(min(_CHUNK_BYTES, boundary_span[0] - position)))
                yield False
            n_rows_before = parser.n_rows_opened
            parser.feed(file.read(boundary_span[1] - boundary_span[0]))
            if parser.n_rows_opened > n_rows_before:
                yield False
                return
        while chunk := file.read(_CHUNK_BYTES):
            parser.feed(chunk)
            yield False
    parser.feed(b"", is_last=True)
    if parser.fields is None:
        raise ValueError("holds no table")
    yield True


def _find_row_start(file: pa.NativeFile, offset: int) -> tuple[int, int] | None:
    """Return the byte span of the first candidate row tag in the chunk at `offset`, if any."""
    match = _ROW_START.search(file.read_at(_CHUNK_BYTES, offset))
    return match and (offset + match.start(), offset + match.end())


def _find_first_row_offset(file: pa.NativeFile) -> int | None:
    parser = _FirstTableParser()
    for position in range(0, file.size(), 2**16):
        parser.feed(file.read_at(2**16, position))
        if parser.first_row_at:
            break
    return parser.first_row_at
