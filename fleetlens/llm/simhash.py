"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Each hash table buckets fingerprints by the bits selected by one mask. For any pair within the Hamming radius,
at least one mask excludes all differing bits (Pagh, "Locality-sensitive hashing without false negatives", 2016).
Comparing within buckets is therefore guaranteed to find every such pair.

Fingerprints are deduplicated before bucketing. Buckets that remain oversized are split by a second set of covering
masks over the unselected bits, which also has no false negatives. At radius 4, the first mask leaves at most 32
bits unselected and the second at most 16, so no task compares more than 65,536 fingerprints pairwise.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlens.llm.batches import map_text_batches
from fleetlens.llm.components import union_components, with_component_id
from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import staged

BITS = 64
ALL_BITS = (1 << BITS) - 1
HASH_SEED = 42
# The number of hash tables doubles with each bit of radius.
MAX_RADIUS = 8
BLOCK_BYTES = 1 << 18
WHITE_SPACE = re.compile(rb"\s")


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of the full ``text`` for each input row.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Text is
    split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. A text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: list[str]) -> list:
        return [
            np.concatenate(
                [_fingerprint(text.encode(), shingle_words) for text in texts]
            )
        ]

    return map_text_batches(documents, lambda: fingerprint_batch, "fingerprint long")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    split_threshold: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits; fingerprint 0 is not special.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    Duplicate rows are preserved, text is never truncated, other columns are ignored, and empty input returns no
    rows. Buckets larger than ``split_threshold`` are subdivided, which does not affect the result.
    """
    hashed = staged(fingerprints(documents, shingle_words)).withColumnRenamed(
        "fingerprint", "node"
    )
    nodes = staged(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    components = with_component_id(
        nodes, find_spanning_links(nodes.select("node"), radius, split_threshold)
    )
    return spread_join(hashed, components, "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def find_spanning_links(
    nodes: DataFrame, radius: int, split_threshold: int
) -> DataFrame:
    """Return (``source``, ``target``) edges between the distinct fingerprints in ``node``.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    """
    masks = build_covering_masks(ALL_BITS, radius)
    refined = [
        _to_signed(
            mask | extra for extra in build_covering_masks(ALL_BITS & ~mask, radius)
        )
        for mask in masks
    ]
    refinements = nodes.sparkSession.createDataFrame(
        pa.table({"mask": _to_signed(masks), "finer": refined})
    )

    key = F.col("node").bitwiseAND(F.col("mask"))
    bucketed = nodes.withColumn(
        "mask", F.explode(F.lit(_to_signed(masks)).cast("array<long>"))
    ).withColumn("key", key)
    bucket_sizes = bucketed.groupBy("mask", "key").count()
    oversized = staged(
        bucket_sizes.filter(F.col("count") > split_threshold).join(
            F.broadcast(refinements), "mask"
        )
    )
    return (
        spread_join(bucketed, oversized, ["mask", "key"], "left")
        .select("node", F.explode(F.coalesce("finer", F.array("mask"))).alias("mask"))
        .repartition(key, "mask")
        .sortWithinPartitions(key, "mask", "node")
        .mapInArrow(partial(_link_buckets, radius=radius), "source long, target long")
    )


def build_covering_masks(bits: int, radius: int) -> list[int]:
    """Build masks, each selecting about half of ``bits``, such that any ``radius`` bits are excluded by some mask.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. Each such vector ``v`` defines a mask
    of the bits whose vectors are not orthogonal to it. Since ``radius`` vectors cannot span that space, some
    ``v`` is orthogonal to all of them.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    vectors = sorted(
        range(1, 2 << radius), key=lambda vector: xxh64_intdigest(str(vector))
    )
    assigned = list(
        zip(
            (1 << position for position in range(BITS) if bits >> position & 1),
            cycle(vectors),
        )
    )
    return sorted(
        {
            sum(bit for bit, bit_vec in assigned if (bit_vec & vector).bit_count() % 2)
            for vector in vectors
        }
    )


def _fingerprint(text: bytes, shingle_words: int) -> np.ndarray:
    votes, n_shingles = np.zeros(BITS, np.int64), 0
    for shingles in _shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * votes > n_shingles, bitorder="little").view("<i8")


def _shingle_blocks(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Iterable[bytes]]]:
    """Yield word shingles, one block of text at a time."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = WHITE_SPACE.search(text, start + BLOCK_BYTES)
        end = boundary.end() if boundary else len(text)
        words, start = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split(),
            end,
        )
        if len(words) >= shingle_words:
            is_short = False
            yield zip(*(words[offset:] for offset in range(shingle_words)))
    if is_short and words:
        yield [words]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each bucket of a sorted partition, buffering the last bucket in case it spans batches."""
    nodes = masks = np.zeros(0, np.int64)
    for batch in batches:
        nodes = np.append(nodes, batch["node"].to_numpy())
        masks = np.append(masks, batch["mask"].to_numpy())
        if len(nodes):
            bucket_ids = _bucket_numbers(nodes, masks)
            tail_start = np.searchsorted(bucket_ids, bucket_ids[-1])
            yield _build_spanning_forest(
                nodes[:tail_start], bucket_ids[:tail_start], radius
            )
            nodes = nodes[tail_start:]
            masks = masks[tail_start:]
    yield _build_spanning_forest(nodes, np.zeros(len(nodes), np.int64), radius)


def _bucket_numbers(nodes: np.ndarray, masks: np.ndarray) -> np.ndarray:
    keys = nodes & masks
    return np.cumsum(
        np.append(False, (keys[1:] != keys[:-1]) | (masks[1:] != masks[:-1]))
    )


def _build_spanning_forest(
    nodes: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return spanning forest edges by comparing fingerprints at increasing offsets, vectorized across buckets."""
    roots = np.arange(len(nodes))
    left = np.arange(len(nodes))
    bucket_ids = np.append(bucket_ids, -1)
    for offset in count(1):
        left = left[bucket_ids[left] == bucket_ids[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count((nodes[left] ^ nodes[left + offset]).view(np.uint64))
            <= radius
        ]
        union_components(roots, matches, matches + offset)
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _to_signed(masks: Iterable[int]) -> list[int]:
    return np.array(list(masks), np.uint64).view(np.int64).tolist()
