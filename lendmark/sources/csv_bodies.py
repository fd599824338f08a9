"""Split CSV bodies into records and fields using Spark's string functions.

Records are terminated by LF, CRLF or EOF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes; an unterminated one extends to EOF. Spark's CSV source
cannot read a column of bodies that each have their own header, and hides the blank lines, ragged
records and bare carriage returns that validation needs to detect.

Every quantifier below is possessive, so matching runs in linear time without growing the stack.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from lendmark.functions import ColumnOrName, as_column
from lendmark.scaling import ensure_parallelism, with_columns_once

# In strict mode, a file with a longer field is treated as malformed CSV.
MAX_FIELD_CHARS = 131_072

# Files above this size are split into blocks of this many records for parallel processing.
MAX_UNCUT_BYTES = 2**18
RECORDS_PER_BLOCK = 2_000

_IN_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_IN_QUOTES}"?+'
_NO_BREAK = rf'[^"\r\n]++|(?<![^,\n]){_QUOTED}|"'

RECORD = rf"(?:{_NO_BREAK}|\r(?!\n))++"
"""Matches a non-blank record, excluding its line terminator; a bare carriage return is data."""

_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED})?+[^,]*+)"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def decode_utf8(body: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(as_column(body).cast("string"))


def _split_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(RECORD), 0)


def _unquote_field(field: Column) -> Column:
    quoted_content = regexp_extract(field, rf'\A"({_IN_QUOTES})', 1)
    suffix = substr(field, length(quoted_content) + 3)
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _has_bare_carriage_return(text: Column) -> Column:
    return text.contains("\r") & ~text.rlike(rf"\A(?:{_NO_BREAK}|\r*+\n|\r++\z)*+\z")


def fails_strict_parsing(text: Column) -> Column:
    """Return true if an unquoted carriage return occurs mid-line or a field is too long."""

    def exceeds_limit(value: Column) -> Column:
        return length(value) > MAX_FIELD_CHARS

    has_oversized_field = exists(
        _split_records(text),
        lambda record: exceeds_limit(record) & exists(_fields(record), exceeds_limit),
    )
    return _has_bare_carriage_return(text) | (exceeds_limit(text) & has_oversized_field)


def count_records(text: Column) -> Column:
    """Count records, including the header and blank lines."""
    return regexp_count(text, lit(rf"{RECORD}(?:\r?\n)?+|\r?\n"))


def count_first_record_fields(text: Column) -> Column:
    """Count the fields in the first record, returning 0 if it is a blank line."""
    first_record = regexp_extract(text, rf"\A{RECORD}", 0)
    return when(btrim(first_record, lit("\r")) == "", 0).otherwise(
        size(_fields(first_record))
    )


def parse_header_names(first_line: ColumnOrName) -> Column:
    """Parse the raw column names from a file's first line, preserving any BOM.

    Returns null if the line is blank or contains a bare carriage return, and an empty array if
    there is no complete line.
    """
    trim_pattern = rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
    line = regexp_replace(decode_utf8(first_line), trim_pattern, "")
    return when(isnull(first_line), array()).when(
        (line != "") & ~_has_bare_carriage_return(line), _fields(line)
    )


def read_csv_blocks(files_df: DataFrame, strict: bool) -> DataFrame:
    """Split ``(object_key, body)`` rows into record-aligned blocks, each with its file's header.

    Columns: object_key, records_before, block_no, block and header. A leading BOM is dropped and
    blank lines are not numbered; the header is record 0. Every file yields at least one block,
    whose header is null if the file is blank or, with ``strict``, fails strict parsing.

    Blocks let tasks process a large file in parallel, and let header lookups run once per block
    instead of once per record. A row with nonzero ``records_before`` is a later chunk of its
    file, prefixed with a copy of the header.
    """
    text = col("text")
    decoded_df = files_df.withColumn("text", decode_utf8("body"))
    if strict:
        decoded_df = decoded_df.withColumn(
            "text", when(~fails_strict_parsing(text), text)
        )
    decoded_df = decoded_df.withColumn(
        "text", substr(text, text.startswith("\ufeff").cast("int") + 1)
    )

    block_pattern = rf"(?:{RECORD}(?:\r?\n)*+){{1,{RECORDS_PER_BLOCK}}}+"
    split_blocks = regexp_extract_all(text, lit(block_pattern), 0)
    block_columns = {
        "blocks": when(octet_length(text) > MAX_UNCUT_BYTES, split_blocks).otherwise(
            array(text)
        ),
        "first": regexp_extract(text, RECORD, 0),
    }
    records_before = (
        col("records_before") if "records_before" in files_df.columns else lit(0)
    )
    blocks_df = with_columns_once(decoded_df, block_columns).select(
        "object_key",
        "first",
        records_before.cast("bigint").alias("records_before"),
        posexplode_outer("blocks").alias("block_no", "block"),
    )
    blocks_df = ensure_parallelism(
        blocks_df.fillna(0), "object_key", "records_before", "block_no"
    )
    first_record = col("first")
    return with_columns_once(
        blocks_df, {"header": when(first_record != "", _fields(first_record))}
    ).drop("first")


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with record_no, fields, ragged and alone.

    ``alone`` is true for the only record in a block. A file without a header still yields
    record 0, with null fields.
    """
    record_arrays_df = with_columns_once(
        blocks, {"records": _split_records(col("block")), "n_columns": size("header")}
    )
    records_df = record_arrays_df.withColumn("alone", size("records") == 1).select(
        "*", posexplode_outer("records").alias("offset", "record")
    )
    index_in_chunk = col("block_no").cast("bigint") * RECORDS_PER_BLOCK + coalesce(
        "offset", lit(0)
    )
    numbered_df = records_df.filter(
        (index_in_chunk > 0) | (col("records_before") == 0)
    ).withColumn("record_no", col("records_before") + index_in_chunk)
    parsed_df = with_columns_once(numbered_df, {"fields": _fields(col("record"))})
    return parsed_df.withColumn("ragged", size("fields") != col("n_columns"))


def summarize_files(files_df: DataFrame) -> DataFrame:
    """Return object_key, n_bytes, line_feeds and first_line for each file, without parsing it.

    These string functions operate on bytes, so they tolerate invalid UTF-8. ``first_line`` is
    null for a file without a line feed.
    """
    text = col("body").cast("string")
    n_bytes = octet_length(text).cast("bigint")
    first_line = when(text.contains("\n"), substring_index(text, "\n", 1))
    return files_df.select(
        "object_key",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length(replace(text, lit("\n"), lit("")))).alias("line_feeds"),
        first_line.cast("binary").alias("first_line"),
    )
