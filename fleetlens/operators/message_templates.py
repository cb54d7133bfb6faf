"""Mine templates from log messages, such as 'Source busy (<*>), waiting <*> seconds'.

Only the first line of a message is used, and known variable patterns are masked first. The rest is learned
from token frequencies, following Vaarandi's SLCT (IPOM 2003). Messages with the same first token and token
count have the same *shape*. At each position in a shape, a token is treated as constant if

- it occurs in a large fraction of the records, or
- it mostly occurs in messages logged by multiple devices, and accounts for a sufficient fraction of the records
  with the same context (all other tokens).

Any other token, such as a user name, is a parameter. Thresholds are relative, so duplicating the input has no effect.

Staged tables are left-joined even where every row has a match. Their files compress so well that in an inner
join Spark may underestimate their size, broadcast them and process all their rows in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import spread_join
from fleetlens.operators.trace_logs import ERROR, WARNING
from fleetlens.sources.scratch import staged

WILDCARD = "<*>"
# Patterns for URLs, Windows paths and GUIDs. Each regex runs only on messages containing its marker substring.
VARIABLE_PATTERNS = {
    "://": r"\b[a-z]++://\S++",
    "\\": r"(?:\b[A-Za-z]:|\\)\\\S*+",
    "-": r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b",
}
# Matches hex codes and numbers, including embedded separators as in addresses and times.
NUMBER_PATTERN = r"[0-9](?:[xX]\p{XDigit}++|[0-9.:,/-]*[0-9])?"
COMMON_WORD_FRACTION = 0.3
CONTEXT_FRACTION = 0.08


def mask_values(records: DataFrame) -> DataFrame:
    """Add a ``masked`` column: the message's first line with known variable patterns replaced by wildcards."""
    masked = F.col("masked")
    records = records.withColumn("masked", F.substring_index("message", "\n", 1))
    for marker, pattern in VARIABLE_PATTERNS.items():
        replaced = F.when(
            masked.contains(marker), F.regexp_replace(masked, pattern, WILDCARD)
        )
        records = records.withColumn("masked", F.coalesce(replaced, masked))
    without_numbers = F.regexp_replace(masked, NUMBER_PATTERN, WILDCARD)
    return records.withColumn(
        "masked", F.trim(F.regexp_replace(without_numbers, r"\s\s+|[^\S ]", " "))
    )


def learn_templates(messages: DataFrame) -> DataFrame:
    """Infer a ``template`` per ``message_id`` from its ``masked`` text, ``records`` count and min/max machine."""
    token_hashes = F.transform(
        "words", lambda token, position: F.xxhash64(position, token)
    )
    tokens = staged(
        messages.withColumn("words", F.split("masked", " "))
        .withColumn("shape", F.xxhash64(F.size("words"), F.get("words", 0)))
        .withColumn(
            "whole",
            F.aggregate(
                token_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
            ),
        )
        .select("*", F.posexplode("words").alias("place", "word"))
        .withColumn("context", F.col("whole").bitwiseXOR(F.xxhash64("place", "word")))
        .drop("masked", "words", "whole")
    )
    machine_bounds = [
        F.min("first_machine").alias("first_machine"),
        F.max("last_machine").alias("last_machine"),
    ]
    context_totals = tokens.groupBy("context").agg(F.sum("records").alias("in_context"))
    is_common_in_context = F.col("records") / F.col("in_context") >= CONTEXT_FRACTION
    is_multi_machine = F.col("first_machine") != F.col("last_machine")
    frequencies = (
        spread_join(tokens, context_totals, "context", "left")
        .groupBy("shape", "place", "word")
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.when(is_common_in_context, F.col("records"))).alias("fitting"),
            F.sum(
                F.when(is_common_in_context & is_multi_machine, F.col("records"))
            ).alias("shared"),
            *machine_bounds,
        )
    )
    position_totals = frequencies.groupBy("shape", "place").agg(
        F.sum("records").alias("total"),
        (F.min("first_machine") == F.max("last_machine")).alias("has_one_machine"),
    )
    is_common = F.col("records") / F.col("total") >= COMMON_WORD_FRACTION
    constant_tokens = (
        spread_join(frequencies, position_totals, ["shape", "place"])
        .filter(
            is_common | F.expr("2 * if(has_one_machine, fitting, shared) >= records")
        )
        .select("shape", "place", "word", F.col("word").alias("fixed"))
    )
    template_token = F.struct(
        "place", F.coalesce("fixed", F.lit(WILDCARD)).alias("word")
    )
    return (
        spread_join(tokens, constant_tokens, ["shape", "place", "word"], "left")
        .groupBy("message_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(template_token))["word"], " "
            ).alias("template")
        )
    )


def rank_templates(records: DataFrame) -> DataFrame:
    """Rank templates and count their records, warnings, errors and devices. Stages intermediate results.

    ``devices_affected`` counts the devices that logged the template as a warning or error. ``rank`` orders
    templates by that count descending, with ties sharing a rank, and is null if no devices are affected.
    """
    severity = F.col("severity")
    per_device = staged(
        mask_values(records)
        .groupBy("masked", F.upper("host").alias("machine"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(severity == WARNING).alias("warnings"),
            F.count_if(severity == ERROR).alias("errors"),
            F.max("local_ts").alias("last_seen"),
        )
        .withColumn("message_id", F.unhex(F.sha2("masked", 256)))
    )
    messages = per_device.groupBy("message_id", "masked").agg(
        F.sum("records").alias("records"),
        F.min("machine").alias("first_machine"),
        F.max("machine").alias("last_machine"),
    )
    totals = [
        *[F.sum(c).alias(c) for c in ("records", "warnings", "errors")],
        F.max("last_seen").alias("last_seen"),
    ]
    templates = staged(
        spread_join(
            per_device.dropna(subset="message_id"),
            learn_templates(messages),
            "message_id",
            "left",
        )
        .groupBy("template", "machine")
        .agg(*totals)
        .groupBy("template")
        .agg(
            F.count_if(F.col("warnings") + F.col("errors") > 0).alias(
                "devices_affected"
            ),
            F.count("*").alias("devices"),
            *totals,
        )
    )

    # Rank from a histogram to avoid a global sort. It stays small: n distinct counts require n * n / 2 records.
    preceding_window = Window.orderBy(F.desc("devices_affected")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        templates.filter(F.col("devices_affected") > 0)
        .groupBy("devices_affected")
        .count()
        .select(
            "devices_affected",
            (F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1).alias(
                "rank"
            ),
        )
    )
    return templates.join(ranks, "devices_affected", "left").select(
        "rank", *templates.columns
    )
