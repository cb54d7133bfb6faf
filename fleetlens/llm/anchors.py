"""Candidate generation for repeated passages: find spans that may match and bucket them for comparison.

The minimizer (``anchor``) of a word window is the minimum hash of its shorter n-grams (winnowing: Schleimer,
Wilkerson and Aiken, 2003). Identical windows share a minimizer, and adjacent windows usually do, so a text splits
into a few overlapping spans with one minimizer each. A span is unique if no other document has its minimizer.
Other spans get a bucket (``home``) based on the minimizer's first occurrence. All spans with that minimizer share
the bucket, as do most spans of a duplicated passage. Minimizers only prune candidates; they do not confirm matches.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from fleetlens.llm.batches import chunk_rows, iter_rows
from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import staged, store_and_count

# ``edition`` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "edition"]
SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "edition": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "anchor": pa.int64(),
        "wording": pa.int64(),
    }
)
# Windows matched locally within a task already have a bucket assigned.
WINDOW_SCHEMA = pa.schema(
    [*SPAN_SCHEMA, ("home", pa.int64()), ("is_reference", pa.bool_())]
)
# A minimizer with more text variants than this is a hot key and is replaced by full-window hashes. Long documents
# start a new bucket every BUCKET_WORDS words. Together these limits bound the reference text per bucket.
MAX_ANCHOR_VARIANTS = 32
BUCKET_WORDS = 4096
# The rolling hash base can be any odd number.
HASH_BASE = 0x9E3779B97F4A7C15
PORTION_BYTES = 1 << 20
# Broadcast up to this many ids to prefilter the texts and avoid shuffling unmatched rows.
MAX_BROADCAST_IDS = 2_000_000


def find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of ``texts`` (``doc_id``, ``edition``, binary ``text``) that may share a window.

    Each span covers words ``start:end`` and has a bucket (``home``). ``is_probe`` means an earlier document has its
    minimizer; ``is_reference`` means a later one does and this is the first span with its text. Every window that
    repeats an earlier document therefore lies in a probe, with an earlier occurrence in a reference in the same bucket.
    """
    all_spans = staged(
        texts.mapInArrow(
            partial(_compute_minimizer_spans, window), from_arrow_schema(SPAN_SCHEMA)
        )
    )
    spans = staged(_assign_buckets(all_spans))
    hot_doc_ids, hot_doc_count = store_and_count(
        staged, spans.where("is_crowded").select("doc_id").distinct()
    )
    if hot_doc_count:
        if hot_doc_count <= MAX_BROADCAST_IDS:
            texts = texts.join(F.broadcast(hot_doc_ids), "doc_id", "semi")
        hot_docs = join_spans(
            texts,
            spans.where("is_crowded").select(*DOCUMENT_KEY, "start", "end", "anchor"),
        )
        windows = staged(
            hot_docs.mapInArrow(
                partial(_hash_windows, window), from_arrow_schema(WINDOW_SCHEMA)
            )
        )
        local_matches = windows.dropna().withColumns(
            {"home": F.xxhash64("home"), "is_probe": ~F.col("is_reference")}
        )
        spans = (
            spans.where("NOT is_crowded")
            .unionByName(
                staged(
                    _assign_buckets(
                        windows.where("home IS NULL").select(*SPAN_SCHEMA.names)
                    )
                )
            )
            .unionByName(local_matches, allowMissingColumns=True)
        )
    return spans.select(
        *DOCUMENT_KEY, "home", "start", "end", "is_reference", "is_probe"
    )


def join_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Inner-join each text to its spans, collected into a ``stretches`` array column."""
    span_list = F.collect_list(F.struct(*spans.drop(*DOCUMENT_KEY).columns)).alias(
        "stretches"
    )
    return texts.join(spans.groupBy(*DOCUMENT_KEY).agg(span_list), DOCUMENT_KEY)


def _assign_buckets(spans: DataFrame) -> DataFrame:
    """Return spans whose minimizer occurs in multiple documents, with their bucket and role flags."""
    position = F.struct(*DOCUMENT_KEY, "start")
    id_ranges = spans.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_spans = staged(
        spread_join(spans, staged(id_ranges.where("first_id < last_id")), "anchor")
    )
    variants = shared_spans.groupBy("anchor", "wording").agg(
        F.min(position).alias("earliest")
    )
    anchor_stats = variants.groupBy("anchor").agg(
        F.min("earliest").alias("origin"), F.count("*").alias("wordings")
    )
    return spread_join(
        shared_spans,
        spread_join(variants, anchor_stats, "anchor"),
        ["anchor", "wording"],
    ).select(
        *SPAN_SCHEMA.names,
        F.xxhash64(
            "origin.doc_id", F.floor(F.col("origin.start") / BUCKET_WORDS)
        ).alias("home"),
        ((position == F.col("earliest")) & (F.col("doc_id") < F.col("last_id"))).alias(
            "is_reference"
        ),
        (F.col("doc_id") > F.col("first_id")).alias("is_probe"),
        (F.col("wordings") > MAX_ANCHOR_VARIANTS).alias("is_crowded"),
    )


def _compute_minimizer_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = max(window // 3, 1)
    for rows in chunk_rows(iter_rows(batches), PORTION_BYTES):
        words = _HashedWords(rows)
        positions = np.arange(max(len(words.owner) - ngram_size + 1, 0))
        minimizers = _sliding_minimum(
            words.hash_of(positions, positions + ngram_size), window - ngram_size + 1
        )
        starts = np.flatnonzero(
            words.owner[: len(minimizers)] == words.owner[window - 1 :]
        )
        if len(starts):
            anchors = minimizers[starts]
            breaks = (np.diff(anchors) != 0) | (np.diff(words.owner[starts]) != 0)
            start = starts[np.r_[True, breaks]]
            end = starts[np.r_[breaks, True]] + window
            yield words.stretches(
                start, end, minimizers[start], words.hash_of(start, end)
            )


def _hash_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Re-key each window in the given spans by its full hash, using its minimizer as a secondary content check.

    Windows found in an earlier document of the same chunk are merged into spans and assigned to that document's
    bucket. A very common passage therefore produces one row per window per chunk rather than per document.
    """
    for rows in chunk_rows(iter_rows(batches), PORTION_BYTES):
        words = _HashedWords(rows)
        runs = [
            (
                offset + span["start"],
                span["end"] - span["start"] - window + 1,
                span["anchor"],
            )
            for offset, (*_, spans) in zip(words.offsets.tolist(), rows, strict=True)
            for span in spans
        ]
        run_starts, count, anchor = np.array(runs, np.int64).T
        starts = np.arange(count.sum()) + np.repeat(
            run_starts - (np.cumsum(count) - count), count
        )
        hashes = words.hash_of(starts, starts + window)
        anchors = anchor.repeat(count)
        doc_ids = words.doc_id(starts)
        order = np.lexsort((starts, doc_ids, anchors, hashes))
        starts = starts[order]
        hashes = hashes[order]
        anchors = anchors[order]
        doc_ids = doc_ids[order]
        is_first = np.r_[True, (np.diff(hashes) != 0) | (np.diff(anchors) != 0)]
        first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        in_first_doc = doc_ids == doc_ids[first_indices]
        yield _with_bucket(
            words.stretches(starts, starts + window, hashes, anchors).filter(
                in_first_doc
            ),
            None,
            None,
        )
        if not in_first_doc.all():
            reference_starts = starts[first_indices[~in_first_doc]]
            buckets = (
                words.doc_id(reference_starts) * np.int64(HASH_BASE >> 2 | 1)
                + reference_starts // BUCKET_WORDS
            )
            yield _merge_adjacent_windows(
                words, starts[~in_first_doc], buckets, window, is_reference=False
            )
            yield _merge_adjacent_windows(
                words, reference_starts, buckets, window, is_reference=True
            )


def _merge_adjacent_windows(
    words: "_HashedWords",
    starts: np.ndarray,
    bucket: np.ndarray,
    window: int,
    is_reference: bool,
) -> pa.RecordBatch:
    """Merge the windows at ``starts`` into spans where they are adjacent and share a document and bucket."""
    starts, unique_indices = np.unique(starts, return_index=True)
    bucket = bucket[unique_indices]
    breaks = (
        (np.diff(starts) != 1)
        | (np.diff(bucket) != 0)
        | (np.diff(words.owner[starts]) != 0)
    )
    start = starts[np.r_[True, breaks]]
    end = starts[np.r_[breaks, True]] + window
    bucket = bucket[np.r_[True, breaks]]
    return _with_bucket(
        words.stretches(start, end, bucket, bucket),
        bucket,
        np.full(len(bucket), is_reference),
    )


def _with_bucket(
    spans: pa.RecordBatch, bucket: np.ndarray | None, is_reference: np.ndarray | None
) -> pa.RecordBatch:
    new_columns = [
        pa.nulls(len(spans)) if values is None else values
        for values in (bucket, is_reference)
    ]
    return pa.record_batch(
        [*spans.columns, *new_columns], names=WINDOW_SCHEMA.names
    ).cast(WINDOW_SCHEMA)


class _HashedWords:
    """Rolling hash over the concatenated words of (doc_id, edition, text, ...) rows."""

    def __init__(self, rows: Sequence[tuple]):
        self._doc_ids, self._editions, texts, *_ = zip(*rows, strict=True)
        words = [text.split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64)
        self.offsets = np.cumsum(counts) - counts
        self.owner = np.repeat(np.arange(len(rows)), counts)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)),
            np.uint64,
            len(self.owner),
        )
        self._sums = np.r_[
            np.uint64(0),
            np.cumsum(hashes * np.cumprod(np.full_like(hashes, HASH_BASE))),
        ]
        self._inverse_powers = np.cumprod(
            np.full_like(hashes, pow(HASH_BASE, -1, 1 << 64))
        )

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (
            (self._sums[end] - self._sums[start]) * self._inverse_powers[start]
        ).view(np.int64)

    def doc_id(self, positions: np.ndarray) -> np.ndarray:
        return np.array(self._doc_ids, np.int64)[self.owner[positions]]

    def stretches(
        self,
        start: np.ndarray,
        end: np.ndarray,
        anchor: np.ndarray,
        variant: np.ndarray,
    ) -> pa.RecordBatch:
        row_indices = self.owner[start]
        key_columns = [self.doc_id(start), np.array(self._editions)[row_indices]]
        offset = self.offsets[row_indices]
        return pa.record_batch(
            [*key_columns, start - offset, end - offset, anchor, variant],
            schema=SPAN_SCHEMA,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
