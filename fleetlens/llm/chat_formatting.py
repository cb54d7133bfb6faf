"""Format conversations with tool calls as canonical JSON training records.

Calls and results are matched by a hash join on conversation and call id, regardless of where or in what order
they were logged. Each result is placed directly after the message that made the call, and a message's calls
and results are sorted by their dependencies. Because a call may depend only on calls in the same or an earlier
message, this gives a topological order of all calls and results.

The join is partitioned by record, so message text is normally shuffled once. Conversation sizes can be highly
skewed, so very long conversations are split into multiple records. Call ids that span records are joined first,
without the text: each result is routed to the record containing its call, and every record that references
the id receives the positions of its first call and first result.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from fleetlens.llm import json_values
from fleetlens.llm.batches import slice_batch
from fleetlens.llm.chat_record import ANSWERED, MADE, MESSAGE, RESULT, ChatRecord
from fleetlens.operators.joins import spread_join
from fleetlens.operators.numbering import numbered
from fleetlens.sources.scratch import staged, store_and_count

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
SUMMARY_SCHEMA = (
    "n_messages int, n_calls int, n_linked int,"
    "problems array<struct<turn: long, code: string, detail: string>>, json string"
)
AFTER_ALL_TURNS = 2**63 - 1
MESSAGES_PER_SLICE = 4096


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, json_values.Schema] | None = None,
    max_messages: int = 8192,
) -> DataFrame:
    """Build one record per conversation, splitting conversations longer than ``max_messages``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``tool_calls`` (a list of
    ``id``, ``name``, ``arguments`` as JSON text and optional ``depends_on`` ids) and, for results,
    ``tool_call_id``. Other columns are ignored. ``tools`` maps each tool to the JSON Schema of its arguments.

    Output columns are ``conv_id``, ``part``, ``is_split``, ``n_messages``, ``n_calls``, ``n_linked``,
    ``problems``, ``json`` and ``valid`` (true if ``problems`` is empty). Input rows are deduplicated, and
    rows with a null ``conv_id`` form one conversation. Nothing else is dropped:

    - Messages without a turn go at the end of the first record (MISSING_TURN), and ties on turn are broken in
      an arbitrary but deterministic order (TIED_TURN). Null roles and texts stay null (UNKNOWN_ROLE, MISSING_TEXT).
    - The first call and the first result for each id are linked. The others keep their original positions
      (REPEATED_CALL_ID, REPEATED_RESULT, ORPHAN_RESULT, UNANSWERED_CALL, MISSING_CALL_ID).
    - Arguments are written as parsed JSON, or as raw text if parsing fails (UNKNOWN_TOOL, INVALID_ARGUMENTS,
      MALFORMED_ARGUMENTS).
    - Calls in a cycle come last in their message (DEPENDENCY_CYCLE, UNKNOWN_DEPENDENCY, LATER_DEPENDENCY).

    Records of a split conversation have ``is_split`` set and ascending ``part`` numbers. Each starts at a user
    message if one is nearby and has at most ``max_messages``, excluding results moved to its calls. Turn numbers
    never cause a split, text is never truncated, and empty input produces no records.
    """
    tools = dict(tools or {})
    for schema in tools.values():
        json_values.require_supported(schema)
    df = _normalize_messages(messages)
    oversized, count = store_and_count(
        staged, df.groupBy("conversation").count().where(F.col("count") > max_messages)
    )
    entries = (
        _split_conversations(df, oversized, max_messages)
        if count
        else df.withColumn("part", F.lit(None).cast("long"))
    )
    entry = F.struct(
        "place", "kind", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    records = entries.groupBy(
        "conv_id",
        F.zeroifnull("part").alias("part"),
        F.isnotnull("part").alias("is_split"),
    )
    return _written(records.agg(F.collect_set(entry).alias("entries")), tools)


def _split_conversations(
    df: DataFrame, oversized: DataFrame, max_messages: int
) -> DataFrame:
    """Return the messages and link entries, with ``part`` set for those in split conversations."""
    outline = staged(_outline_conversations(df, oversized))
    parts = staged(_assign_parts(outline, max_messages))
    call_refs = (
        outline.join(parts, ["conversation", "place"])
        .select("*", F.inline("mentions"))
        .drop("mentions")
    )
    call_refs = call_refs.dropna(subset="tool_call_id")
    links = staged(_links_across_records(call_refs))
    entries = (
        df.where(F.col("kind") == MESSAGE)
        .withColumn("home", F.col("place"))
        .unionByName(
            _route_results_to_calls(df.where(F.col("kind") == RESULT), links, "left"),
            allowMissingColumns=True,
        )
        .unionByName(_build_link_entries(call_refs, links), allowMissingColumns=True)
    )
    return spread_join(
        entries,
        parts.withColumnRenamed("place", "home"),
        ["conversation", "home"],
        "left",
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Fill in optional fields and add each message's ``kind`` and ``place`` (its sort key and identifier)."""
    calls, call_id = F.array(), F.lit(None)
    if "tool_call_id" in messages.columns:
        call_id = F.col("tool_call_id")
    if "tool_calls" in messages.columns:
        has_dependencies = (
            "depends_on" in messages.schema["tool_calls"].dataType.elementType.names
        )

        def normalize_call(call: Column) -> Column:
            deps = (
                F.coalesce(F.array_compact(call["depends_on"]), F.array())
                if has_dependencies
                else F.array()
            )
            return F.struct(call["id"], call["name"], call["arguments"], deps)

        calls = F.coalesce(
            F.transform(F.array_compact("tool_calls"), normalize_call), F.array()
        )
    df = messages.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.col("text").cast("string"),
        calls.cast(TOOL_CALLS_TYPE).alias("tool_calls"),
        call_id.cast("string").alias("tool_call_id"),
    )
    hash_cols = [
        col
        for name in ("role", "text", "tool_call_id")
        for col in (F.col(name), F.isnull(name))
    ]
    position = F.struct(
        F.coalesce("turn", F.lit(AFTER_ALL_TURNS)).alias("turn"),
        F.xxhash64("turn", F.to_json("tool_calls"), *hash_cols).alias("tie"),
    )
    is_result = (F.size("tool_calls") == 0) & (
        F.col("tool_call_id").isNotNull() | F.col("role").eqNullSafe("tool")
    )
    kind = F.when(is_result, RESULT).otherwise(MESSAGE)
    # Wrapping ``conv_id`` in a struct makes it a null-safe join key.
    return df.withColumns(
        {"conversation": F.struct("conv_id"), "place": position, "kind": kind}
    )


def _outline_conversations(df: DataFrame, oversized: DataFrame) -> DataFrame:
    """Return the call ids (``mentions``) referenced by each distinct message in the oversized conversations."""

    def tag_call_ids(kind: str, ids: Column) -> Column:
        return F.transform(
            ids,
            lambda call_id: F.struct(
                F.lit(kind).alias("kind"), call_id.alias("tool_call_id")
            ),
        )

    results = tag_call_ids(RESULT, F.array("tool_call_id"))
    calls = tag_call_ids(MADE, F.col("tool_calls.id"))
    deps = tag_call_ids(MESSAGE, F.flatten("tool_calls.depends_on"))
    call_refs = (
        F.when(F.col("kind") == RESULT, results)
        .otherwise(F.array_union(calls, deps))
        .alias("mentions")
    )
    outline = df.select(
        "conversation",
        "conv_id",
        "place",
        F.expr("role <=> 'user' AS opens_exchange"),
        call_refs,
    )
    return spread_join(outline, oversized, "conversation", "semi").distinct()


def _assign_parts(outline: DataFrame, max_messages: int) -> DataFrame:
    """Assign a ``part`` to each position in conversations with more than ``max_messages`` distinct messages.

    Messages are grouped into buckets of half the limit. A part starts at the first user message of each bucket.
    """
    ranked = numbered(outline.drop("mentions"), "rank", "conversation", "place")
    sizes = ranked.groupBy("conversation").agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("messages")
    )
    bucketed = spread_join(
        ranked, sizes.where(F.col("messages") > max_messages), "conversation"
    )
    bucketed = bucketed.withColumn(
        "slot", F.expr(f"(rank - first_rank) div {max(max_messages // 2, 1):d}")
    )
    user_turns = bucketed.where("opens_exchange AND slot > 0").groupBy(
        "conversation", "slot"
    )
    with_start = spread_join(
        bucketed,
        user_turns.agg(F.min("rank").alias("start")),
        ["conversation", "slot"],
        "left",
    )
    return with_start.selectExpr(
        "conversation", "place", "if(rank < start, slot - 1, slot) AS part"
    )


def _call_join_key() -> Column:
    """Build a join key from the conversation id and call id."""
    return F.struct("conv_id", "tool_call_id").alias("call")


def _links_across_records(call_refs: DataFrame) -> DataFrame:
    """Return the first call and first result positions for each ``call`` referenced by multiple records."""
    made_at, answered_at = (
        F.min(F.when(F.col("kind") == kind, F.col("place"))) for kind in (MADE, RESULT)
    )
    return (
        call_refs.groupBy(_call_join_key())
        .agg(
            made_at.alias("made_at"),
            answered_at.alias("answered_at"),
            (F.min("part") < F.max("part")).alias("apart"),
        )
        .where("apart")
        .drop("apart")
    )


def _route_results_to_calls(df: DataFrame, links: DataFrame, how: str) -> DataFrame:
    """Join rows to their links and set ``home`` to the call's position for linked results, else the row's own."""
    is_first_result = (F.col("kind") == RESULT) & (
        F.col("place") == F.col("answered_at")
    )
    target_position = F.coalesce(F.when(is_first_result, F.col("made_at")), "place")
    return spread_join(df.select("*", _call_join_key()), links, "call", how).withColumn(
        "home", target_position
    )


def _build_link_entries(call_refs: DataFrame, links: DataFrame) -> DataFrame:
    """Build entries that give each record the first call and result positions of ids shared with other records."""
    first_positions = F.create_map(
        F.lit(MADE), "made_at", F.lit(ANSWERED), "answered_at"
    )
    return (
        _route_results_to_calls(call_refs, links, "inner")
        .select(
            "conv_id",
            "conversation",
            "home",
            "tool_call_id",
            F.explode(first_positions).alias("kind", "place"),
        )
        .where(F.col("place").isNotNull())
    )


def _written(records: DataFrame, tools: dict) -> DataFrame:
    summary_schema = DataType.fromDDL(SUMMARY_SCHEMA)
    summary_type = pa.struct(to_arrow_schema(summary_schema))
    schema = StructType([*records.drop("entries").schema, *summary_schema])
    column_names = schema.names

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(
                batch, pc.list_value_length(batch["entries"]), MESSAGES_PER_SLICE
            ):
                summaries = [
                    ChatRecord(entries, tools).summary()
                    for entries in chunk["entries"].to_pylist()
                ]
                keys = chunk.drop_columns("entries").columns
                yield pa.record_batch(
                    [*keys, *pa.array(summaries, summary_type).flatten()],
                    names=column_names,
                )

    return records.mapInArrow(format_batches, schema).withColumn(
        "valid", F.size("problems") == 0
    )
