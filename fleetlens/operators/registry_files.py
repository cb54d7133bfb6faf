"""Parse registry export files and detect changes between consecutive snapshots. Example input::

    [HKEY_LOCAL_MACHINE\\SOFTWARE\\Vendor]
    "Text"="a \\"quoted\\" string"
    "Number"=dword:0000001f
    @=hex(2):41,00,\\
      00,00
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import matches
from fleetlens.functions.times import utc_date, utc_text
from fleetlens.operators.bundles import strip_bundles_prefix
from fleetlens.operators.diagnostics import REPORT_TIME_FORMAT
from fleetlens.operators.joins import spread_join
from fleetlens.operators.lines import computed_once
from fleetlens.operators.ranking import top_n_per_key
from fleetlens.sources.scratch import staged

EXPORT_HEADER = "Windows Registry Editor Version 5.00"
# Hives abbreviated to drive names, matching the registry lists in the snapshots.
HIVES = {"HKEY_LOCAL_MACHINE": "HKLM:", "HKEY_CURRENT_USER": "HKCU:"}

QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\["\\])*+"'
VALUE_NAME_PATTERN = f"(?:@|{QUOTED_STRING_PATTERN})"
BYTE_LIST_PATTERN = r"(?:\p{XDigit}{2}(?:,\p{XDigit}{2})*+)?"
ENTRY_PATTERN = (
    VALUE_NAME_PATTERN
    + "=(?:"
    + QUOTED_STRING_PATTERN
    + r"|dword:\p{XDigit}{8}|hex(?:\(\p{XDigit}\))?:"
    + BYTE_LIST_PATTERN
    + ")"
)
LINE_END_PATTERN = r"(?<!,\\)(?:\r\n|(?<!\r)\n)"
CONTINUATION_PATTERN = r"\\\r?\n *"
# Maps each UTF-16 byte order mark to its encoding and a regex for one valid character's bytes, read as Latin-1.
UTF16_ENCODINGS_BY_BOM = {
    b"\xff\xfe": ("UTF-16LE", r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]"),
    b"\xfe\xff": ("UTF-16BE", r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF]."),
}
UTF8_BOM = b"\xef\xbb\xbf"


def parse_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate exports and parse them into one row per value, with its starting line number.

    Invalid entries are flagged 'MALFORMED' and entries without a valid key line above them 'NO_KEY'; both
    keep their ``raw_text``. A file that cannot be decoded yields one 'UNREADABLE' row with its ``raw_content``.
    Files are shuffled once for deduplication, and their lines need no further shuffle. Decoding happens before
    the shuffle, which roughly halves the size of UTF-16 files.
    """
    decoded = computed_once(exports, "text", _decoded(F.col("content")))
    decoded = decoded.withColumn(
        "raw_content", F.when(F.isnull("text"), F.col("content"))
    )
    files = top_n_per_key(decoded, per=["export_id"], by=["snapshot_id"])
    line_window = Window.partitionBy("export_id").orderBy("place")
    line, raw_text = F.col("line"), F.col("raw_text")
    logical_line = F.when(
        raw_text.contains("\n"), F.regexp_replace(raw_text, CONTINUATION_PATTERN, "")
    ).otherwise(raw_text)
    continuation_count = F.length(raw_text) - F.length(F.replace(raw_text, F.lit("\n")))
    # The window buffers a task's lines, so drop blank lines before it and add the logical line column after it.
    lines = (
        files.select(
            "export_id",
            "snapshot_id",
            "file_name",
            "raw_content",
            F.posexplode_outer(F.split("text", LINE_END_PATTERN)).alias(
                "place", "raw_text"
            ),
        )
        .filter(raw_text.isNull() | ~raw_text.isin("", EXPORT_HEADER))
        .withColumns(
            {
                "line_no": F.coalesce(
                    F.col("place")
                    + 1
                    + F.sum(continuation_count).over(line_window)
                    - continuation_count,
                    F.lit(0),
                ),
                "heading": F.last(
                    F.when(raw_text.startswith("["), logical_line), ignorenulls=True
                ).over(line_window),
            }
        )
    )
    lines = computed_once(lines, "line", logical_line).filter(
        line.isNull() | ~(line.startswith(";") | _is_key_line(line))
    )
    error = F.when(line.isNull(), "UNREADABLE").when(
        ~matches(line, ENTRY_PATTERN), "MALFORMED"
    )
    lines = computed_once(
        lines,
        "error",
        error.when(~_is_key_line(F.coalesce("heading", F.lit(""))), "NO_KEY"),
    )
    is_valid = F.col("error").isNull()
    lines = computed_once(
        lines,
        "written_name",
        F.when(is_valid, F.regexp_extract(line, rf"\A{VALUE_NAME_PATTERN}", 0)),
    )

    raw_value = F.substr(line, F.length("written_name") + 2)
    hex_digits = F.substring_index(raw_value, ":", -1)
    value = (
        F.when(raw_value.startswith('"'), _unquote(raw_value))
        .when(raw_value.startswith("dword"), F.conv(hex_digits, 16, 10))
        .otherwise(F.lower(F.replace(hex_digits, F.lit(","))))
    )
    return lines.select(
        "export_id",
        "line_no",
        "snapshot_id",
        "file_name",
        F.when(is_valid, _abbreviate_hive(_strip_delimiters(F.col("heading")))).alias(
            "path"
        ),
        _unquote(F.col("written_name")).alias("name"),
        F.when(raw_value.startswith('"'), "string")
        .otherwise(F.lower(F.substring_index(raw_value, ":", 1)))
        .alias("value_type"),
        value.alias("value"),
        "error",
        F.when(~is_valid, raw_text).alias("raw_text"),
        "raw_content",
    )


def is_export(head: Column) -> Column:
    """Check whether a file's leading bytes start with the export header line in any supported encoding."""
    encodings = {b"": "utf-8", UTF8_BOM: "utf-8"} | {
        bom: encoding for bom, (encoding, _) in UTF16_ENCODINGS_BY_BOM.items()
    }
    has_header = F.lit(False)
    for bom, encoding in encodings.items():
        header, *header_lines = (
            F.lit(bom + f"{EXPORT_HEADER}{eol}".encode(encoding))
            for eol in ("", "\n", "\r\n")
        )
        has_header |= (
            (head == header)
            | F.startswith(head, header_lines[0])
            | F.startswith(head, header_lines[1])
        )
    return F.coalesce(has_header, F.lit(False))


def build_exports_table(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build a ``registry_exports`` table from files whose ``name`` is ``<device>-yyyy-MM-dd-HH-mm/...``.

    The name may have a ``bundles/`` prefix. The folder is the join key to snapshots; ``snapshot_id`` is null if
    none matches that device and minute. ``export_id`` is a hash of name and content, made negative to avoid
    collisions with the site's own ids.
    """
    folder = F.lower(
        F.concat_ws("-", "machine_name", utc_text("collected_at", REPORT_TIME_FORMAT))
    )
    snapshot_lookup = snapshots.groupBy(folder.alias("folder")).agg(
        F.max("snapshot_id").alias("snapshot_id")
    )
    files = files.withColumn("name", strip_bundles_prefix("name"))
    files_with_folder = files.withColumn(
        "folder", F.lower(F.substring_index("name", "/", 1))
    )
    return spread_join(files_with_folder, snapshot_lookup, "folder", "left").select(
        F.bitwise_not(F.shiftrightunsigned(F.xxhash64("name", "content"), 1)).alias(
            "export_id"
        ),
        "snapshot_id",
        F.substring_index("name", "/", -1).alias("file_name"),
        "content",
    )


def detect_registry_changes(values: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the settings 'ADDED', 'REMOVED' or 'CHANGED' between consecutive snapshots.

    ``values`` is the output of ``parse_exports``. A file is compared only if it has entries and no errors in both
    snapshots, so a missing or truncated file is not mistaken for a deleted key. Paths and names are
    case-insensitive, and duplicate settings resolve to the last occurrence. Intermediate results are staged.
    """
    file_keys = ["snapshot_id", "file_name"]
    setting_keys = ["path", "name"]
    normalized = values.withColumns(
        {column: F.lower(column) for column in setting_keys}
    )
    settings = staged(
        top_n_per_key(
            normalized, per=[*file_keys, *setting_keys], by=["export_id", "line_no"]
        ).select(
            *file_keys, *setting_keys, F.struct("value_type", "value").alias("held")
        )
    )
    valid_files = (
        settings.groupBy(*file_keys)
        .agg((F.count("*") == F.count("path")).alias("is_sound"))
        .filter("is_sound")
    )
    file_pairs = staged(
        _with_previous_id(snapshots)
        .join(valid_files.select(*file_keys), "snapshot_id")
        .join(
            valid_files.withColumnRenamed("snapshot_id", "previous_id"),
            ["previous_id", "file_name"],
            "semi",
        )
    )
    previous_settings = settings.withColumnsRenamed(
        {"snapshot_id": "previous_id", "held": "old"}
    )
    old_values = previous_settings.join(file_pairs, ["previous_id", "file_name"])
    new_values = settings.withColumnRenamed("held", "new").join(file_pairs, file_keys)
    join_keys = ["machine_id", "snapshot_id", "previous_id", "file_name", *setting_keys]
    change_type = (
        F.when(F.isnull("old"), "ADDED")
        .when(F.isnull("new"), "REMOVED")
        .otherwise("CHANGED")
    )
    diff_columns = [
        F.col(f"{side}.{field}").alias(f"{side}_{suffix}")
        for side in ("old", "new")
        for field, suffix in (("value_type", "type"), ("value", "value"))
    ]
    return (
        old_values.join(new_values, join_keys, "full")
        .filter("NOT old <=> new")
        .select(*join_keys, change_type.alias("change"), *diff_columns)
    )


def _with_previous_id(snapshots: DataFrame) -> DataFrame:
    """Return distinct snapshots with the id of the same machine's previous snapshot.

    Snapshots are sorted within each day; only one row per day is sorted across a machine's full history.
    """
    distinct_snapshots = snapshots.select(
        "machine_id", "snapshot_id", "collected_at"
    ).distinct()
    dated_snapshots = distinct_snapshots.withColumn("day", utc_date("collected_at"))
    last_id_of_day = F.max(F.struct("collected_at", "snapshot_id"))["snapshot_id"]
    previous_day_ids = (
        dated_snapshots.groupBy("machine_id", "day")
        .agg(last_id_of_day.alias("carried"))
        .withColumn(
            "carried",
            F.lag("carried").over(Window.partitionBy("machine_id").orderBy("day")),
        )
    )
    previous_id_in_day = F.lag("snapshot_id").over(
        Window.partitionBy("machine_id", "day").orderBy("collected_at", "snapshot_id")
    )
    return dated_snapshots.join(previous_day_ids, ["machine_id", "day"]).select(
        "machine_id",
        "snapshot_id",
        F.coalesce(previous_id_in_day, "carried").alias("previous_id"),
    )


def _decoded(content: Column) -> Column:
    """Decode file content, or return null if it is invalid. Bytes are validated first to avoid decoding errors."""

    def has_bom(bom: bytes) -> Column:
        return content.substr(1, len(bom)) == F.lit(bom)

    def strip_bom(bom: bytes) -> Column:
        return F.substr(content, F.lit(len(bom) + 1))

    text = F.try_validate_utf8(
        F.when(has_bom(UTF8_BOM), strip_bom(UTF8_BOM)).otherwise(content).cast("string")
    )
    for bom, (encoding, char_pattern) in UTF16_ENCODINGS_BY_BOM.items():
        is_valid = matches(
            F.decode(strip_bom(bom), "ISO-8859-1"), f"(?s:{char_pattern})*+"
        )
        text = F.when(
            has_bom(bom), F.when(is_valid, F.decode(strip_bom(bom), encoding))
        ).otherwise(text)
    return text


def _is_key_line(line: Column) -> Column:
    return line.startswith("[") & line.endswith("]") & (line != "[]")


def _strip_delimiters(text: Column) -> Column:
    return text.substr(F.lit(2), F.length(text) - 2)


def _unquote(text: Column) -> Column:
    return F.regexp_replace(_strip_delimiters(text), r"\\(.)", "$1")


def _abbreviate_hive(path: Column) -> Column:
    hive = F.substring_index(path, "\\", 1)
    drive = F.coalesce(
        *[
            F.when(F.lower(hive) == name.lower(), abbreviation)
            for name, abbreviation in HIVES.items()
        ],
        hive,
    )
    return F.concat(drive, F.substr(path, F.length(hive) + 1))
