"""Parse CSV files into records of string fields using Spark expressions.

Spark's CSV reader applies one header to all files by position, converts empty fields to nulls,
cannot report why a file is malformed, and cannot split a file with multiline fields.

CSV dialect: a field that starts with a double quote may contain commas, line breaks and doubled
quotes, and text after its closing quote is appended to it. Other quotes and backslashes are
literal. Records end in LF or CRLF. A byte order mark and lines of only spaces or tabs are skipped.

A record may span any number of segments. A record too large for a Spark row fails the job.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    startswith,
    substr,
    transform,
    when,
)

from deskflow.runtime import checkpoint_dataframe
from deskflow.sources.landing import read_ranges

# All repetitions are possessive, so matching is linear and long input cannot overflow the stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
_LITERAL_QUOTE = r'(?<=[^,\n])"'
_RECORD = rf'(?:[^"\r\n]++|\r(?!\n)|{_LITERAL_QUOTE}|{_QUOTED})++'
_EMPTY_LINES = r"(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"
# An unclosed quote consumes the remaining text and produces an empty record.
_NEXT_RECORD = rf"\G{_EMPTY_LINES}(?:({_RECORD})(?:\r?\n|\z)|(?s:.++))"
_NEXT_FIELD = rf"\G((?:{_QUOTED})?+[^,]*+),"
_ALL_QUOTES_CLOSED = rf'\A(?:[^"]++|{_LITERAL_QUOTE}|{_QUOTED})*+\z'
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_FILE_COLUMNS = ("source_file", "store", "location", "size")


def _decode_content() -> Column:
    content = col("content")
    has_bom = (col("start") == 0) & startswith(content, lit(_BYTE_ORDER_MARK))
    without_bom = substr(content, lit(len(_BYTE_ORDER_MARK) + 1))
    return when(has_bom, without_bom).otherwise(content).cast("string")


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, f'^"({_INSIDE_QUOTES})', 1)
    suffix = substr(field, length(quoted_text) + 3)
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    return when(record.contains('"'), transform(raw, _unquote)).otherwise(
        split(record, ",")
    )


def parse_segments(contents: DataFrame) -> DataFrame:
    """Parse the ``content`` of whole files or of segments aligned to record boundaries."""
    text = col("text")
    error = (
        when(text.isNull(), col("failure"))
        .when(~is_valid_utf8(text), "not_utf8")
        .when(array_contains("record_texts", ""), "open_quote")
    )
    records = regexp_extract_all(coalesce(text, lit("")), lit(_NEXT_RECORD), 1)
    return (
        contents.withColumn("text", _decode_content())
        .withColumn("record_texts", records)
        .select(
            "source_file",
            col("start").alias("segment"),
            ((col("start") == 0) & (col("end") == col("size"))).alias("is_whole"),
            error.alias("problem"),
            transform("record_texts", _split_fields).alias("records"),
        )
        .withColumn("widest", array_max(transform("records", size)))
    )


def _align_to_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Convert blocks of lines to record-aligned byte ranges, setting ``problem`` for invalid files.

    Whether a block starts inside a quoted field depends on the preceding blocks, so each block is
    evaluated for both cases in parallel. A block either sets, preserves or toggles the quote
    state, and a window over these small summaries resolves the actual state at every block.
    """
    quoted_text = concat(lit('"'), "text")
    first_record = regexp_substr(quoted_text, lit(rf"\A{_RECORD}\r?\n"))
    summaries = blocks.withColumn("text", _decode_content()).select(
        *_FILE_COLUMNS,
        "start",
        "failure",
        (~col("text").rlike(_ALL_QUOTES_CLOSED)).cast("int").alias("from_outside"),
        (~quoted_text.rlike(_ALL_QUOTES_CLOSED)).cast("int").alias("from_inside"),
        (col("start") + octet_length(first_record) - 1).alias("resumes_at"),
    )
    window = Window.partitionBy("source_file").orderBy("start")
    # A block's final quote state is the last state set, inverted once per toggling block since.
    toggles = count_if(col("from_outside") > col("from_inside")).over(window)
    forced = when(
        col("from_outside") == col("from_inside"), col("from_inside") - toggles
    )
    ends_inside = (
        coalesce(last("forced", True).over(window), lit(0)) + toggles
    ) % 2 == 1
    start = when(lag("ends_inside").over(window), col("resumes_at")).otherwise(
        col("start")
    )
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_open_quote = last("ends_inside").over(file_window)
    error = coalesce(
        F.max("failure").over(file_window), when(has_open_quote, "open_quote")
    )
    return (
        summaries.withColumn("forced", forced)
        .withColumn("ends_inside", ends_inside)
        .withColumns({"cut": start, "problem": error})
        .filter(isnotnull("cut"))
        .withColumn("end", coalesce(lead("cut").over(window), "size"))
        .withColumn("start", col("cut"))
        .filter(col("start") < col("end"))
        .select(*_FILE_COLUMNS, "start", "end", "problem")
    )


def parse_large_files(
    files: DataFrame, segment_bytes: int, num_partitions: int
) -> DataFrame:
    """Parse listed files in segments of about ``segment_bytes``, across ``num_partitions``."""
    offsets = sequence(lit(0).cast("bigint"), col("size") - 1, lit(segment_bytes))
    ranges = files.withColumn("start", explode(offsets)).withColumn(
        "end", least(col("start") + segment_bytes, "size")
    )
    blocks = read_ranges(ranges.repartition(num_partitions, "source_file", "start"))
    # Blocks that fall entirely within a longer line are empty.
    non_empty_blocks = blocks.filter(~octet_length("content").eqNullSafe(0))
    segments = checkpoint_dataframe(_align_to_record_boundaries(non_empty_blocks))
    valid = segments.filter(isnull("problem")).repartition(
        num_partitions, "source_file", "start"
    )
    invalid = segments.filter(isnotnull("problem")).selectExpr(
        "source_file",
        "start AS segment",
        "false AS is_whole",
        "problem",
        "array() AS records",
    )
    return parse_segments(read_ranges(valid)).unionByName(
        invalid, allowMissingColumns=True
    )
