"""Parse and format the tagged trace logs written by management agents::

    <![LOG[message]LOG]!><time="10:00:00.12360" date="02-25-2025" component="" context="" type="1" thread="" file="">

The time is local and is followed, with no separator, by the time zone bias in minutes (60 here).
A message may span multiple lines.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.text import matches, mentions, parse_unsigned_int
from fleetlens.functions.times import utc_text, parse_utc_timestamp
from fleetlens.operators.joins import spread_join
from fleetlens.operators.lines import (
    line_block_id,
    computed_once,
    deduplicate_lines,
    tail,
    length_without_partial_char,
)
from fleetlens.sources.scratch import staged

OPENING, CLOSING = "<![LOG[", "]LOG]!>"
# The attributes of the tag that follows the message, in order. Values never contain quotes.
ATTRIBUTES = ("time", "date", "component", "context", "type", "thread", "file")
TAG_FORMAT = "<" + " ".join(f'{name}="{{{name}}}"' for name in ATTRIBUTES) + ">"
RECORD_FORMAT = OPENING + "{message}" + CLOSING + TAG_FORMAT
CLOCK_FORMAT = "HH:mm:ss.SSS"
DATE_FORMAT = "MM-dd-yyyy"
DATE_AND_TIME_PATTERN = r"\d\d-\d\d-\d{4} \d\d:\d\d:\d\d\.\d{3}[+-]?\d{1,4}"
# Fast path for times and dates that a regex alone can validate. Leap days take the slow path.
PLAIN_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}[+-]?\d{1,4}"
PLAIN_DATE_PATTERN = r"(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])-[1-9]\d{3}"
INFO, WARNING, ERROR = 1, 2, 3


def parse_trace_lines(
    lines: DataFrame, mentioning: Sequence[str] | None = None
) -> DataFrame:
    """Parse trace log lines into deduplicated records, keyed by path and first line number.

    A record runs from a line that starts with the opening delimiter to the next such line. ``local_ts`` is
    the logged time, with no time zone conversion. A record with a malformed tag or an invalid timestamp is
    not ``valid`` and has only its ``raw_text``. ``mentioning`` keeps only records whose text contains one of
    the given phrases, ignoring case, and drops the others before they are shuffled or parsed.

    Most records fit on one line and need no context. The rest are reassembled in a separate pass,
    which is staged.
    """
    trace_lines = _select_trace_lines(lines)
    reassembled = _merge_across_blocks(
        staged(_merge_within_blocks(_extract_fragments(trace_lines)))
    )
    phrase_filter = F.lit(True) if mentioning is None else mentions("text", *mentioning)
    single_line_records = deduplicate_lines(
        trace_lines.filter(phrase_filter & _is_complete_record())
    ).drop("block")
    return parse_records(
        single_line_records.unionByName(reassembled.filter(phrase_filter))
    )


def find_incomplete_records(lines: DataFrame) -> DataFrame:
    """Return each log's last record if it is invalid, as ``path``, ``line_no`` and its text so far in ``line``."""
    trace = _select_trace_lines(lines)
    last_starts = (
        trace.filter(F.col("text").startswith(OPENING))
        .groupBy("path")
        .agg(F.max("line_no").alias("opened_at"))
    )
    records = (
        spread_join(trace.filter(~_is_complete_record()), last_starts, "path")
        .filter("line_no >= opened_at")
        .groupBy("path", "opened_at")
        .agg(F.min("line_no").alias("line_no"), _concat_fragments().alias("text"))
        .filter("line_no = opened_at")
    )
    return (
        parse_records(records)
        .filter("NOT valid")
        .selectExpr("path", "line_no", "raw_text AS line")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which holds each record's full text, with the parsed columns."""
    passthrough_columns = [column for column in records.columns if column != "text"]
    records = computed_once(records, "closed_at", F.instr("text", CLOSING))
    tag = F.when(
        F.col("closed_at") > 0, F.substr("text", F.col("closed_at") + len(CLOSING))
    )
    # Splitting a tag on quotes yields alternating literal text and attribute values.
    *tokens, tag_end = TAG_FORMAT.split('"')
    records = computed_once(records, "parts", F.split(tag, '"', len(tokens) + 1))
    attrs = {name: F.get("parts", tokens.index(f"{{{name}}}")) for name in ATTRIBUTES}
    is_well_formed = F.get("parts", len(tokens)).startswith(tag_end)
    for index in range(0, len(tokens), 2):
        is_well_formed &= F.get("parts", index) == tokens[index]
    is_well_formed &= matches(
        F.concat_ws(" ", attrs["date"], attrs["time"]), DATE_AND_TIME_PATTERN
    )

    time_of_day = attrs["time"].substr(1, len(CLOCK_FORMAT))
    bias = attrs["time"].substr(len(CLOCK_FORMAT) + 1, 5)
    year = attrs["date"].substr(7, 4)
    month_and_day = attrs["date"].substr(1, 5)
    local_ts = parse_utc_timestamp(
        F.concat(year, F.lit("-"), month_and_day, F.lit(" "), time_of_day)
    )
    records = computed_once(records, "local_ts", F.when(is_well_formed, local_ts))

    is_valid = F.col("local_ts").isNotNull()
    suffix_len = F.length(F.get("parts", len(tokens))) - len(tag_end)
    parsed_columns = {
        "message": F.substring(
            "text", len(OPENING) + 1, F.col("closed_at") - len(OPENING) - 1
        ),
        "local_ts": F.col("local_ts"),
        "bias": bias.cast("int"),
        "component": attrs["component"],
        "context": attrs["context"],
        "severity": parse_unsigned_int(attrs["type"], max_digits=1),
        "thread": attrs["thread"],
        "source_file": attrs["file"],
    }
    return records.select(
        *passthrough_columns,
        is_valid.alias("valid"),
        *[
            F.when(is_valid, column).alias(name)
            for name, column in parsed_columns.items()
        ],
        F.when(~is_valid, F.col("text")).alias("raw_text"),
        F.when(is_valid, F.length("text") - suffix_len)
        .otherwise(length_without_partial_char("text"))
        .alias("raw_length"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep only the valid records from the output of ``parse_trace_lines``."""
    return records.filter("valid").drop("valid", "raw_text", "raw_length")


def trace_records(
    lines: DataFrame, mentioning: Sequence[str] | None = None
) -> DataFrame:
    """Parse trace log lines and return the valid records."""
    return filter_valid_records(parse_trace_lines(lines, mentioning))


def get_latest_records(records: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` records of each log, with ``place`` as their rank from the end.

    Records are ordered by line number, so a clock that moves backwards does not affect the result.
    """
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("line_no")))
    return tail(records, count).select(
        "path", "line_no", rank.alias("place"), "local_ts", "severity", "message"
    )


def format_record() -> Column:
    """Serialize a parsed record to the trace format. Values round-trip, except that a null severity becomes 0."""
    formatted_ts = utc_text("local_ts", CLOCK_FORMAT + DATE_FORMAT)
    values = {
        "message": F.col("message"),
        "time": F.concat(
            formatted_ts.substr(1, len(CLOCK_FORMAT)), F.col("bias").cast("string")
        ),
        "date": formatted_ts.substr(len(CLOCK_FORMAT) + 1, len(DATE_FORMAT)),
        "component": F.col("component"),
        "context": F.col("context"),
        "type": F.coalesce("severity", F.lit(0)).cast("string"),
        "thread": F.col("thread"),
        "file": F.col("source_file"),
    }
    parts = re.split(r"\{(\w+)}", RECORD_FORMAT)
    return F.concat(
        *[
            values[part] if index % 2 else F.lit(part)
            for index, part in enumerate(parts)
        ]
    )


def _select_trace_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("log_type") == "trace").select(
        "path", "line_no", "host", F.col("line").alias("text")
    )


def _is_complete_record() -> Column:
    """Check whether a line is guaranteed to be a valid record on its own, regardless of the lines after it."""
    patterns = dict.fromkeys(ATTRIBUTES, '[^"]*+') | {
        "time": PLAIN_TIME_PATTERN,
        "date": PLAIN_DATE_PATTERN,
    }
    suffix = F.substr("text", F.instr("text", CLOSING))
    return F.col("text").startswith(OPENING) & suffix.rlike(
        r"\A" + re.escape(CLOSING) + TAG_FORMAT.format(**patterns)
    )


def _extract_fragments(trace_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that are not complete records, plus a marker where each run of complete records starts.

    ``is_open`` is true for a line that opens a record, null for a continuation line and false for a
    marker. Complete records make up nearly all of the input but are needed here only to terminate the
    preceding record, so they are shuffled as bitmaps, each covering 64 consecutive lines.
    """
    is_complete = F.col("is_whole")
    bit_offset = F.col("line_no").bitwiseAND(63).cast("int")
    grouped = (
        computed_once(trace_lines, "is_whole", _is_complete_record())
        .groupBy(
            "path",
            (F.col("line_no") - F.when(is_complete, bit_offset).otherwise(0)).alias(
                "base"
            ),
            *[
                F.when(~is_complete, F.col(column)).alias(column)
                for column in ("host", "text")
            ],
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(line_no & 63))) AS bits"))
        .withColumn("run_starts", F.expr("bits & ~shiftleft(bits, 1)"))
    )
    is_marker = F.col("text").isNull()
    marker_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("run_starts", bit) == 1
    )
    offsets = F.when(is_marker, marker_offsets).otherwise(F.array(F.lit(0)))
    return grouped.select("*", F.explode(offsets).alias("offset")).select(
        "path",
        (F.col("base") + F.col("offset")).alias("line_no"),
        "host",
        "text",
        F.when(is_marker, False)
        .when(F.col("text").startswith(OPENING), True)
        .alias("is_open"),
    )


def _merge_within_blocks(fragments: DataFrame) -> DataFrame:
    """Within each block, append continuation fragments to the fragment that opens their record.

    Fragments before a block's first record are merged into one continuation fragment. Markers and their
    continuations are dropped unless they end the block. The last fragment of a block is flagged ``is_last``.
    """
    block_window = Window.partitionBy("path", "block").orderBy("line_no")
    annotated = fragments.withColumn("block", line_block_id()).withColumns(
        {
            **_record_start_columns(block_window),
            "is_last": F.lead("line_no").over(block_window).isNull(),
        }
    )
    follows_marker = F.col("first_is_open").eqNullSafe(False)
    return (
        annotated.filter(~follows_marker | F.col("is_last"))
        .groupBy("path", "block", "first_no", F.col("first_is_open").alias("is_open"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("host", "line_no").alias("host"),
            _concat_fragments().alias("text"),
            F.bool_or("is_last").alias("is_last"),
        )
        .drop("block", "first_no")
    )


def _merge_across_blocks(fragments: DataFrame) -> DataFrame:
    """Reassemble the text of each record whose first line is not a complete record.

    Only the first and last fragments of a block can belong to a record that spans blocks, so only their
    line numbers, two per block, are compared across a file.
    """
    is_continuation = F.col("is_open").isNull()
    record_starts = (
        fragments.filter(is_continuation | F.col("is_last"))
        .withColumns(
            _record_start_columns(Window.partitionBy("path").orderBy("line_no"))
        )
        .filter(is_continuation & F.col("first_is_open"))
        .select("path", "line_no", "first_no")
    )
    # Build the hash table from the line numbers and stream the text. Without the hint, Spark would
    # broadcast the text based on its compressed size.
    continuations = fragments.filter(is_continuation).join(
        record_starts.hint("shuffle_hash"), ["path", "line_no"]
    )
    merged_continuations = continuations.groupBy("path", "first_no").agg(
        _concat_fragments().alias("rest")
    )
    return (
        fragments.filter("is_open")
        .join(
            merged_continuations.withColumnRenamed("first_no", "line_no"),
            ["path", "line_no"],
            "left",
        )
        .select(
            "path", "line_no", "host", F.concat_ws("\n", "text", "rest").alias("text")
        )
    )


def _record_start_columns(window: WindowSpec) -> dict[str, Column]:
    """Return columns that forward-fill ``line_no`` and ``is_open`` from the last non-continuation fragment."""
    return {
        "first_no": F.max(F.when(F.col("is_open").isNotNull(), F.col("line_no"))).over(
            window
        ),
        "first_is_open": F.last("is_open", ignorenulls=True).over(window),
    }


def _concat_fragments() -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
