"""Exact deduplication using Patricia tries keyed on the full text.

Hashes are used only for partitioning; texts are compared byte for byte. Each map task first deduplicates its
input in a trie and emits each distinct text once. This limits skew: even a text that makes up a third of the
corpus sends its reducer only one row per map task. Texts are partitioned by length and content hash, and the
reducer's trie determines the id to keep and the group size.

A reducer receives its texts in byte order, that is, one subtree at a time. Unprocessed subtrees stay in
Spark's sorter, on disk if necessary, and completed ones are flushed to the output whenever the trie exceeds
its memory limit. Partitions can therefore be any size, and tasks need no spill files of their own.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.batches import SLICE_BYTES, slice_batch, with_text_bytes
from fleetlens.llm.patricia import PatriciaTrie, Terminal
from fleetlens.sources.scratch import staged

# A row with text represents the ``copies`` in its task. A row without is a duplicate, represented by ``speaker``.
CANDIDATE_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "speaker": pa.int64(),
        "digest": pa.binary(),
        "copies": pa.int64(),
        "text": pa.binary(),
    }
)
# The same rows without text. Only representative rows have ``keeper`` and ``group_size`` populated.
RESOLUTION_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "speaker": pa.int64(),
        "digest": pa.binary(),
        "keeper": pa.int64(),
        "group_size": pa.int64(),
    }
)
ROW_OVERHEAD = 100


def find_exact_duplicates(
    documents: DataFrame,
    fold_case: bool = False,
    keep_largest_id: bool = False,
    trie_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Each group of identical texts keeps its smallest ``doc_id``, or its largest if ``keep_largest_id`` is set.
    ``fold_case`` lowercases A-Z before texts are compared and hashed. Null text is treated as empty. Duplicate
    rows are all counted and returned. A row with a null id is counted but never kept, so a group with only null
    ids has a null ``keep_id``. Other columns are ignored, texts of any length are compared in full, and empty
    input returns no rows. ``trie_bytes`` limits the memory of each trie and does not affect the result.
    """
    # Tries keep the smallest rank. Flipping all bits reverses the order of ids and cannot overflow.
    as_rank = F.bitwise_not if keep_largest_id else lambda identifier: identifier
    ranked = documents.select(
        as_rank(F.col("doc_id").cast("long")).alias("rank"), "text"
    )
    candidates = with_text_bytes(ranked, ["rank"]).mapInArrow(
        partial(_emit_candidates, fold_case=fold_case, trie_bytes=trie_bytes),
        from_arrow_schema(CANDIDATE_SCHEMA),
    )
    partition_key = F.when(F.col("text").isNull(), F.col("rank")).otherwise(
        F.xxhash64(F.length("text"), "digest")
    )
    resolved = staged(
        candidates.repartition(partition_key)
        .sortWithinPartitions("text")
        .mapInArrow(
            partial(_resolve_candidates, trie_bytes=trie_bytes),
            from_arrow_schema(RESOLUTION_SCHEMA),
        )
    )
    resolved = resolved.withColumn("claim", F.struct("speaker", "digest"))
    representatives = resolved.where(F.col("group_size").isNotNull())
    local_duplicates = (
        resolved.where(F.col("group_size").isNull())
        .drop("keeper", "group_size")
        .join(
            representatives.select("claim", "keeper", "group_size").distinct(), "claim"
        )
    )
    return representatives.unionByName(local_duplicates).select(
        as_rank(F.col("rank")).alias("doc_id"),
        as_rank(F.col("keeper")).alias("keep_id"),
        "group_size",
        F.coalesce(F.col("rank") == F.col("keeper"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _emit_candidates(
    batches: Iterator[pa.RecordBatch], fold_case: bool, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_terminals() -> Iterator[Terminal]:
        trie = PatriciaTrie()
        for rank, text in _iter_rows(batches):
            trie.insert(text.lower() if fold_case else text, rank)
            if trie.size > trie_bytes:
                yield from trie.spill_all()
        yield from trie.spill_all()

    def iter_candidates() -> Iterator[tuple]:
        for terminal in iter_terminals():
            representative, digest = terminal.smallest, sha256(terminal.key).digest()
            yield representative, representative, digest, terminal.copies, terminal.key
            terminal.identifiers.remove(representative)
            yield from (
                (rank, representative, digest, None, None)
                for rank in terminal.identifiers
            )

    return _to_batches(iter_candidates(), CANDIDATE_SCHEMA)


def _resolve_candidates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    def resolve_terminals(terminals: Iterable[Terminal]) -> Iterator[tuple]:
        for terminal in terminals:
            digest = sha256(terminal.key).digest()
            yield from (
                (rank, rank, digest, terminal.smallest, terminal.copies)
                for rank in terminal.identifiers
            )

    def iter_resolved_rows() -> Iterator[tuple]:
        trie = PatriciaTrie()
        for rank, representative, digest, copies, text in _iter_rows(batches):
            if text is None:
                yield rank, representative, digest, None, None
                continue
            trie.insert(text, rank, copies)
            if trie.size > trie_bytes:
                yield from resolve_terminals(trie.spill_before(text))
        yield from resolve_terminals(trie.spill_all())

    return _to_batches(iter_resolved_rows(), RESOLUTION_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in slice_batch(batch, pc.binary_length(batch["text"])):
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack rows into record batches of a few megabytes, accounting for any text in the last field."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += ROW_OVERHEAD + (
            len(row[-1]) if isinstance(row[-1], bytes) else 0
        )
        if pending_bytes > SLICE_BYTES:
            yield pa.record_batch(list(zip(*pending, strict=True)), schema=schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending, strict=True)), schema=schema)
