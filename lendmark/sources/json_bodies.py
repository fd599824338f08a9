"""Strictly parse JSON bodies against a declared schema using Spark's built-in parser.

``from_json`` stops after the first value and ignores trailing content, and ``try_parse_json``
rejects NaN and duplicate keys, so neither can validate a file on its own. Each body is therefore
wrapped in an array and followed by a random sentinel: the body is exactly one JSON value if the
parser finds the sentinel as the second element.

Spark also reformats unquoted numbers that it reads as strings, and accepts NaN only along with
tokens such as +INF. Numbers and NaN are therefore quoted before parsing.
"""

import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    startswith,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from lendmark.functions import ColumnOrName, as_column
from lendmark.scaling import with_columns_once
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Parse outcomes. SCHEMA_MISMATCH is an object with a non-array value in an array field.
INVALID = "invalid"
NOT_AN_OBJECT = "not_an_object"
SCHEMA_MISMATCH = "misfit"
OBJECT = "object"

_SENTINEL_TOKEN = uuid.uuid4().hex
_SENTINEL_KEY = f"frame_{_SENTINEL_TOKEN}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":"end"}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Prefixes that record whether a value was originally an unquoted literal or a string.
_WAS_BARE = f"{_SENTINEL_TOKEN}b"
_WAS_QUOTED = f"{_SENTINEL_TOKEN}q"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"NaN|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NON_NUMERIC_PATTERN = rf"(?:[\s\[\]{{}},:]++|{_STRING_PATTERN}|true|false|null)*+"
_NEXT_NUMBER_PATTERN = (
    rf"\G({_NON_NUMERIC_PATTERN})({_NUMBER_PATTERN})(?=\s*+(?:[,\]}}]|\z))"
)

# Values treated as an empty array when found in an array field.
_EMPTY_VALUES = ("null", '""', "{}", "false", "0")


def _build_key_pattern(*names: str) -> str:
    """Build a regex that captures any of the given JSON keys, up to the start of its value."""
    return rf'("(?<!\\")(?:{"|".join(names)})"\s*+:\s*+)'


def _get_field_names(data_type: DataType) -> list[str]:
    if isinstance(data_type, StructType):
        return [
            name
            for field in data_type
            for name in (field.name, *_get_field_names(field.dataType))
        ]
    return (
        _get_field_names(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else []
    )


def _quote_numbers(text: Column, schema: StructType, verbatim: str | None) -> Column:
    if verbatim:
        text = regexp_replace(
            text, f'{_build_key_pattern(verbatim)}"', f'$1"{_WAS_QUOTED}'
        )
        text = regexp_replace(
            text, f"{_build_key_pattern(verbatim)}null", f'$1"{_WAS_BARE}null"'
        )
        return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_WAS_BARE}$2"')
    needs_quoting = text.contains("NaN") | text.rlike(
        rf"{_build_key_pattern(*_get_field_names(schema))}[-\d]"
    )
    return when(
        needs_quoting, regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    ).otherwise(text)


def get_verbatim_json(field: ColumnOrName) -> Column:
    """Return the JSON text of a field read as ``verbatim``; null only if it was missing."""
    field = as_column(field)
    json_text = when(
        field.startswith(_SENTINEL_TOKEN), quote_json_string(field)
    ).otherwise(field)
    return plain_text(regexp_replace(json_text, f'"{_WAS_BARE}([^"]*+)"', "$1"))


def plain_text(field: ColumnOrName) -> Column:
    """Strip sentinel prefixes from a string field that was read alongside a ``verbatim`` field."""
    return regexp_replace(field, f"{_SENTINEL_TOKEN}.", "")


def strip_bom(body: ColumnOrName) -> Column:
    """Remove a single leading byte order mark, if present."""
    body, bom = as_column(body), "\ufeff".encode()
    return when(startswith(body, lit(bom)), substr(body, lit(len(bom) + 1))).otherwise(
        body
    )


def replace_null_with_empty(body: ColumnOrName, field_name: str) -> Column:
    """Replace a field's explicit null with an empty string, so it differs from a missing field."""
    text = try_validate_utf8(as_column(body).cast("string"))
    updated_body = regexp_replace(
        text, f"{_build_key_pattern(field_name)}null", '$1""'
    ).cast("binary")
    return when(text.contains("null"), updated_body).otherwise(as_column(body))


def _parse_with_sentinel(text: Column, data_type: DataType) -> Column:
    """Parse text into ``[value, sentinel]``, or null on invalid JSON or a type mismatch."""
    schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(data_type))
        .add("unparsed", StringType())
    )
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{_SENTINEL_JSON}]}}"))
    parsed = array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    valid_results = F.filter(
        parsed, lambda x: x.unparsed.isNull() & (size(x[_SENTINEL_KEY]) == 2)
    )
    return get(valid_results, 0)[_SENTINEL_KEY]


def _with_string_elements(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_elements(f.dataType)) for f in data_type]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type


def _parse_items(value: Column, data_type: DataType) -> Column:
    """Parse a value typed by :func:`_with_string_elements` into ``data_type``, item by item."""
    if isinstance(data_type, StructType):
        return struct(
            *[_parse_items(value[f.name], f.dataType).alias(f.name) for f in data_type]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return transform(
            value,
            lambda item: when(
                item.startswith("{"), from_json(item, data_type.elementType)
            ),
        )
    return value


def _classify_parse_failure(
    text: Column, quoted_text: Column, schema: StructType
) -> Column:
    """Classify why a body failed to parse against its schema."""
    is_valid_json = get(_parse_with_sentinel(quoted_text, StringType()), 1).eqNullSafe(
        _SENTINEL_JSON
    )
    shape = when(~is_valid_json, INVALID).when(~text.rlike(r"\A\s*\{"), NOT_AN_OBJECT)
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            field_json = to_json(from_json(text, f"{field.name} variant")[field.name])
            shape = shape.when(
                ~field_json.startswith("[") & ~field_json.isin(*_EMPTY_VALUES),
                SCHEMA_MISMATCH,
            )
    return shape.otherwise(OBJECT)


def read_json_bodies(
    df: DataFrame, schema_ddl: str, verbatim: str | None = None
) -> DataFrame:
    """Replace the binary ``body`` column with ``shape`` and the fields in ``schema_ddl``.

    A valid body is a single UTF-8 JSON value with optional surrounding whitespace. NaN is allowed,
    and duplicate keys resolve to the last value. A non-string value in a string field is returned
    as JSON text, with numbers preserved exactly. Malformed bodies never fail the job or drop rows.

    ``verbatim`` names a field that will be written back as JSON. Read it with
    :func:`get_verbatim_json`, and the other string fields with :func:`plain_text`.

    A body that matches the schema is parsed once. Only the others are reparsed, to classify the
    failure and recover the items that do match.
    """
    schema = StructType.fromDDL(schema_ddl)
    text = col("text")
    parse_result = col("fitted")
    schema_with_sentinel = StructType(
        [*schema, StructField(_SENTINEL_KEY, StringType())]
    )
    raw_text = col("written")
    decoded_df = with_columns_once(
        df, {"written": try_validate_utf8(col("body").cast("string"))}
    )
    decoded_df = with_columns_once(
        decoded_df, {"text": _quote_numbers(raw_text, schema, verbatim)}
    )
    parsed_df = with_columns_once(
        decoded_df, {"fitted": _parse_with_sentinel(text, schema_with_sentinel)}
    )

    matches_schema = (
        get(parse_result, 0).isNotNull()
        & get(parse_result, 1)[_SENTINEL_KEY].isNotNull()
    )
    recovered = _parse_items(
        from_json(text, _with_string_elements(schema_with_sentinel)),
        schema_with_sentinel,
    )
    result_columns = {
        "shape": when(matches_schema, OBJECT).otherwise(
            _classify_parse_failure(raw_text, text, schema)
        ),
        "document": when(matches_schema, get(parse_result, 0)).otherwise(recovered),
    }
    return with_columns_once(parsed_df, result_columns).select(
        *[name for name in df.columns if name != "body"],
        "shape",
        *[
            when(is_object(), col("document")[name]).alias(name)
            for name in schema.names
        ],
    )


def is_object() -> Column:
    """Return true for rows from :func:`read_json_bodies` whose body is a valid JSON object."""
    return col("shape").isin(OBJECT, SCHEMA_MISMATCH)


def quote_json_string(text: ColumnOrName) -> Column:
    """Quote and escape text as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def _remove_json_field(body: bytes, field_name: str) -> bytes:
    """Remove all top-level members of this name from a valid JSON object; no value is decoded."""
    members = []
    depth = 0
    start = body.index(b"{") + 1
    key = None
    for token in re.finditer(rf"{_STRING_PATTERN}|[\[\]{{}},]".encode(), body):
        depth += (token[0] in (b"[", b"{")) - (token[0] in (b"]", b"}"))
        if depth == 0 or (depth == 1 and token[0] == b","):
            if key != field_name:
                members.append(body[start : token.start()])
            start, key = token.end(), None
        elif key is None and token[0].startswith(b'"'):
            key = json.loads(token[0].decode())
    return b"{%s}" % b",".join(members)


def set_json_field(body: ColumnOrName, field_name: str, value: ColumnOrName) -> Column:
    """Set a string field in a JSON object body, leaving all other fields unchanged.

    The field is appended without parsing the body. Only the rare body that already contains the
    field name is processed in Python, to avoid a duplicate key.
    """

    @arrow_udf("binary")
    def remove_field(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                raw_body and _remove_json_field(raw_body, field_name)
                for raw_body in bodies.to_pylist()
            ],
            "binary",
        )

    body = as_column(body)
    contains_field_name = body.cast("string").contains(f'"{field_name}"')
    document = coalesce(remove_field(when(contains_field_name, body)), body).cast(
        "string"
    )
    separator = when(document.contains(":"), ", ").otherwise("")
    without_closing_brace = regexp_replace(document, r"\}\s*+\z", "")
    appended = concat(
        without_closing_brace,
        separator,
        lit(f'"{field_name}": '),
        quote_json_string(value),
        lit("}"),
    )
    return appended.cast("binary")
