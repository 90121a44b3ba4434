"""Fallback parser for sky culture documents that Spark's JSON parser rejects.

Spark's parser limits nesting depth and the length of strings and numbers. A valid document must
not be dropped because an unused field exceeds those limits.
"""

import json
import re

import pyarrow as pa

from zenithal.session import register_module_by_value

register_module_by_value(__name__)

_ENTRY_FIELDS = {
    "iau": pa.string(),
    "english": pa.string(),
    "lines": pa.list_(pa.list_(pa.int64())),
}
PARSED_DOCUMENT_TYPE = pa.struct(
    {"is_json": pa.bool_(), "entries": pa.list_(pa.struct(_ENTRY_FIELDS))}
)

# Maximum nesting depth of any extracted value.
_MAX_DEPTH = 5

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)


def read_documents(texts: pa.Array) -> pa.Array:
    """Parse each text into a JSON validity flag and its entries. Mistyped fields become null."""
    return pa.array(
        [_parse_document(text) if text else None for text in texts.to_pylist()],
        PARSED_DOCUMENT_TYPE,
    )


def _parse_document(text: str) -> dict:
    try:
        entries = _get_typed_field(_parse_shallow(text), "constellations", list)
    except ValueError:
        return {"is_json": False}
    return {
        "is_json": True,
        "entries": entries and [_coerce_entry(entry) for entry in entries],
    }


def _coerce_entry(entry: object) -> dict:
    english_name = _get_typed_field(
        _get_typed_field(entry, "common_name", dict), "english", str
    )
    labels = {"iau": _get_typed_field(entry, "iau", str), "english": english_name}
    lines = _get_typed_field(entry, "lines", list)
    return {
        **{
            name: label and label.encode(errors="replace")
            for name, label in labels.items()
        },
        "lines": lines
        and [_parse_star_ids(line) if type(line) is list else None for line in lines],
    }


def _parse_star_ids(line: list) -> list[int | None]:
    return [
        token if type(token) is int and -(2**63) <= token < 2**63 else None
        for token in line
    ]


def _get_typed_field(value: object, name: str, expected_type: type) -> object:
    return (
        value[name]
        if type(value) is dict and type(value.get(name)) is expected_type
        else None
    )


def _parse_shallow(text: str) -> object:
    """Parse JSON iteratively. Containers deeper than `_MAX_DEPTH` are validated, then emptied."""
    stack = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container_json = "".join(stack.pop())
            if len(stack) > _MAX_DEPTH:
                container_json = json.dumps(type(_parse_strict_json(container_json))())
            stack[-1].append(container_json)
    if len(stack) > 1:
        raise ValueError("An array or object is never closed.")
    return _parse_strict_json("".join(stack[0]))


def _parse_strict_json(text: str) -> object:
    """Parse JSON, rejecting NaN and Infinity. Huge integers are truncated but still overflow int64."""
    return json.loads(
        text, parse_constant=int, parse_int=lambda digits: int(digits[:21])
    )
