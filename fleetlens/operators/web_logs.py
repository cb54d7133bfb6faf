"""Parse W3C extended format web server logs and analyze client requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import matches, parse_unsigned_int
from fleetlens.functions.times import (
    MINUTE,
    period_start,
    utc_date,
    parse_utc_timestamp,
)
from fleetlens.operators.joins import spread_join
from fleetlens.operators.lines import (
    line_block_id,
    computed_once,
    deduplicate_lines,
    tail,
    length_without_partial_char,
)
from fleetlens.operators.totals import with_grand_total
from fleetlens.sources.scratch import staged

FIELDS_DIRECTIVE = "#Fields: "
NULL_MARKER = "-"
# Maps each typed column to its field name in the log.
TYPED_FIELDS = {
    "date": "date",
    "time": "time",
    "client_ip": "c-ip",
    "method": "cs-method",
    "uri": "cs-uri-stem",
    "status": "sc-status",
    "time_taken": "time-taken",
}
HTTP_FORBIDDEN = 403
STORM_REQUEST_THRESHOLD = 20
# An HLL sketch with 2**14 buckets has a standard error under 1% and uses at most 16 kB.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def parse_web_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate web log data lines and parse each using the nearest preceding '#Fields:' header.

    In addition to the typed columns, ``fields`` maps every field name to its value. Malformed lines have
    nulls in all parsed columns and an ``error``: 'NO_HEADER', 'FIELD_COUNT' or 'BAD_TIME'. Headers are
    parsed once, staged, and joined to the blocks they apply to, which avoids sorting the lines.
    """
    web_lines = lines.filter(F.col("log_type") == "web").select(
        "path", "line_no", "host", "line"
    )
    layouts = staged(_resolve_field_layouts(web_lines))
    entries = deduplicate_lines(
        web_lines.filter((F.col("line") != "") & ~F.col("line").startswith("#"))
    )
    join_condition = (
        (F.col("path") == F.col("header_path"))
        & (F.col("block") == F.col("header_block"))
        & (F.col("line_no") > F.col("header_no"))
        & (
            F.col("next_header_no").isNull()
            | (F.col("line_no") < F.col("next_header_no"))
        )
    )
    entries = computed_once(
        entries.join(layouts, join_condition, "left"), "values", F.split("line", " ")
    )

    def get_field(column: str) -> Column:
        return F.nullif(F.get("values", F.col(f"{column}_at")), F.lit(NULL_MARKER))

    field_count_matches = F.size("values") == F.col("field_count")
    timestamp_str = F.concat(get_field("date"), F.lit(" "), get_field("time"))
    has_timestamp_format = matches(
        timestamp_str, "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    )
    entries = computed_once(
        entries,
        "ts",
        F.when(
            field_count_matches & has_timestamp_format,
            parse_utc_timestamp(timestamp_str),
        ),
    )

    is_valid = F.col("ts").isNotNull()
    field_values = F.when(
        F.size("names") == F.col("field_count"), F.col("values")
    ).otherwise(F.transform("name_places", lambda index: F.get("values", index)))
    parsed_columns = {
        "client_ip": get_field("client_ip"),
        "method": get_field("method"),
        "uri": get_field("uri"),
        "status": parse_unsigned_int(get_field("status"), max_digits=9),
        "time_taken": parse_unsigned_int(get_field("time_taken"), max_digits=9).cast(
            "bigint"
        ),
        "fields": F.map_from_arrays("names", field_values),
    }
    error = F.when(F.col("header_no").isNull(), "NO_HEADER").when(
        ~field_count_matches, "FIELD_COUNT"
    )
    return entries.select(
        "path",
        "line_no",
        "host",
        "ts",
        *[
            F.when(is_valid, column).alias(name)
            for name, column in parsed_columns.items()
        ],
        error.when(~is_valid, "BAD_TIME").alias("error"),
        F.when(~is_valid, F.col("line")).alias("raw_text"),
        length_without_partial_char("line").alias("raw_length"),
    )


def get_latest_headers(lines: DataFrame) -> DataFrame:
    """Return the ``path``, ``line_no`` and ``line`` of the last '#Fields:' header in each web log."""
    headers = lines.filter((F.col("log_type") == "web") & is_header()).select(
        "path", "line_no", "line"
    )
    return tail(headers, 1)


def is_header() -> Column:
    """Return a predicate that is true for '#Fields:' header lines."""
    return F.col("line").startswith(FIELDS_DIRECTIVE)


def filter_valid_requests(entries: DataFrame) -> DataFrame:
    """Keep the rows of ``parse_web_lines`` that parsed without error."""
    return entries.filter(F.col("ts").isNotNull()).drop(
        "error", "raw_text", "raw_length"
    )


def get_latest_requests(requests: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` requests of each log, ranked newest first in ``place``."""
    recency_rank = F.row_number().over(
        Window.partitionBy("path").orderBy(F.desc("ts"), F.desc("line_no"))
    )
    return tail(requests, count).select(
        "path",
        "line_no",
        recency_rank.alias("place"),
        "ts",
        "client_ip",
        "uri",
        "status",
    )


def client_requests(requests: DataFrame, client_ip: str, count: int) -> DataFrame:
    """Take the last ``count`` requests of each log across all clients, then filter to ``client_ip``."""
    return (
        tail(requests, count)
        .filter(F.col("client_ip") == client_ip)
        .select(
            "path", "line_no", "host", "ts", "method", "uri", "status", "time_taken"
        )
    )


def find_storm_clients(
    requests: DataFrame, min_requests: int = STORM_REQUEST_THRESHOLD
) -> DataFrame:
    """Find clients that sent a server at least ``min_requests`` in a minute, with the server's total for that minute."""
    per_client = (
        requests.select(
            _server(), period_start("ts", MINUTE).alias("minute"), "client_ip"
        )
        .filter("server IS NOT NULL AND minute IS NOT NULL")
        .groupBy("server", "minute", "client_ip")
        .agg(F.count("*").alias("requests"))
    )
    per_server = per_client.groupBy("server", "minute").agg(
        F.sum("requests").alias("server_requests")
    )
    # Both sides of the join share one scan of the logs, provided no predicate is pushed down to only
    # one side. Hence the null checks above, and a single predicate on the aggregate here instead of two.
    meets_threshold = (
        F.when(F.col("client_ip").isNotNull(), F.col("requests")) >= min_requests
    )
    return spread_join(
        per_client.filter(meets_threshold), per_server, ["server", "minute"]
    )


def find_forbidden_clients(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Find client IPs that received HTTP 403, with the matching device when there is exactly one."""
    is_forbidden = F.col("status") == HTTP_FORBIDDEN
    forbidden_clients = (
        requests.filter(F.col("client_ip").isNotNull())
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_forbidden).alias("refused"),
            F.max(F.when(is_forbidden, F.col("ts"))).alias("last_refused"),
        )
        .filter(F.col("refused") > 0)
    )
    devices_by_ip = (
        devices.select(
            "machine_id", F.explode(F.array_distinct("ip_addresses")).alias("client_ip")
        )
        .groupBy("client_ip")
        .agg(
            F.count("*").alias("device_count"),
            F.when(F.count("*") == 1, F.min("machine_id")).alias("machine_id"),
        )
    )
    return forbidden_clients.join(devices_by_ip, "client_ip", "left").fillna(
        {"device_count": 0}
    )


def estimate_distinct_clients(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct client IPs per server and day, per server and overall.

    HLL sketches are built once per server and day, then merged for the totals.
    """
    daily_sketches = (
        requests.filter(F.col("client_ip").isNotNull())
        .groupBy(_server(), utc_date("ts").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg(F.xxhash64("client_ip"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    distinct_clients = F.hll_sketch_estimate(
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
    ).alias("clients")
    return with_grand_total(
        daily_sketches, ["server", "day"], sums=["requests"], others=[distinct_clients]
    ).drop("depth")


def estimate_request_latency(requests: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 response times per server and URI."""
    quantiles = F.percentile_approx(
        "time_taken", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        requests.filter(F.col("uri").isNotNull())
        .groupBy(_server(), F.lower("uri").alias("uri"))
        .agg(
            F.count("time_taken").alias("requests"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
        .filter(F.col("requests") > 0)
    )


def _server() -> Column:
    return F.lower("host").alias("server")


def _resolve_field_layouts(web_lines: DataFrame) -> DataFrame:
    """Return one row per block and applicable header, if any, with the header's line range and field indexes."""
    header = F.when(F.col("line").isNotNull(), F.struct("line_no", "line"))
    blocks = (
        web_lines.select(
            "path",
            line_block_id(),
            *[F.when(is_header(), F.col(c)).alias(c) for c in ("line_no", "line")],
        )
        .distinct()
        .groupBy("path", "block")
        .agg(F.sort_array(F.collect_list(header)).alias("headers"))
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited_header = F.last(
        F.try_element_at("headers", F.lit(-1)), ignorenulls=True
    ).over(preceding_window)
    active_headers = (
        blocks.withColumn(
            "headers", F.array_compact(F.array_prepend("headers", inherited_header))
        )
        .withColumn("starts", F.col("headers.line_no"))
        .select(
            "path",
            "block",
            "starts",
            F.posexplode_outer("headers").alias("i", "header"),
        )
        .withColumn(
            "all_names",
            F.split(F.substr("header.line", F.lit(len(FIELDS_DIRECTIVE) + 1)), " "),
        )
    )

    def get_field_index(name: Column | str) -> Column:
        return (F.array_position("all_names", name) - 1).cast("int")

    return active_headers.select(
        F.col("path").alias("header_path"),
        F.col("block").alias("header_block"),
        F.col("header.line_no").alias("header_no"),
        F.get("starts", F.col("i") + 1).alias("next_header_no"),
        F.size("all_names").alias("field_count"),
        F.array_distinct("all_names").alias("names"),
        F.transform(F.array_distinct("all_names"), get_field_index).alias(
            "name_places"
        ),
        *[
            get_field_index(name).alias(f"{column}_at")
            for column, name in TYPED_FIELDS.items()
        ],
    )
