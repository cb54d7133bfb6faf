"""Exact counts of frequent word n-grams per language, without shuffling the text of rare n-grams.

The first pass sends each n-gram to its hash partition as a four-byte fingerprint. Each partition merges its
input into a Misra-Gries summary whose capacity exceeds its total count (``mass``) divided by the threshold, so
every frequent n-gram is retained as a candidate. Hash collisions can only add false positives. The second pass
rescans the texts and counts the candidates (``survivors``) by their actual words.

Candidates are broadcast if their measured size is within the limit. Otherwise the texts are hashed into
blocks, and each block looks up its own n-grams in the candidate partitions.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetlens.llm.batches import (
    map_rows,
    chunk_rows,
    iter_rows,
    get_shuffle_partitions,
    with_text_bytes,
)
from fleetlens.llm.misra_gries import Summary, summarize
from fleetlens.sources.scratch import staged

# N-grams never span these characters.
BOUNDARY_BYTES = b".,;:!?\n\v\f\r"
BOUNDARY_TO_PERIOD = bytes.maketrans(BOUNDARY_BYTES, b"." * len(BOUNDARY_BYTES))
UNKNOWN_LANGUAGE = "und"
# Use one hash partition per PARTITION_BYTES of text to bound its total count. Each text chunk emits a row per
# partition, so at MANY_PARTITIONS they grow to MAX_PARTITION_BYTES before any more are added.
PARTITION_BYTES = 8 << 20
MANY_PARTITIONS = 8192
MAX_PARTITION_BYTES = 64 << 20
PARTITIONS_PER_TASK = 2
PORTION_BYTES = 4 << 20
# Base of the polynomial n-gram hash. Any odd number works.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# An n-gram key is its partition id followed by a fingerprint of this many bits.
FINGERPRINT_BITS = 32
COUNT_SCHEMA = "lang string, n_words int, phrase binary, count long"


def count_frequent_ngrams(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``lang``, ``n_words``, ``phrase`` and ``count`` for n-grams that occur at least ``min_count`` times.

    Each language also has an empty phrase, with ``n_words`` 0, holding its total word count. The result is staged.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = with_text_bytes(
        documents.select("doc_id", language, "text"), ["doc_id", "lang"]
    )
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = max(
        min(text_bytes / PARTITION_BYTES, MANY_PARTITIONS),
        text_bytes / MAX_PARTITION_BYTES,
    )
    n_tasks = max(
        math.ceil(n_partitions / PARTITIONS_PER_TASK), get_shuffle_partitions(texts)
    )
    scanner = _Scanner(min_count, max_words, n_tasks * PARTITIONS_PER_TASK)

    partial_counts = (
        map_rows(
            texts.drop("doc_id"),
            scanner.tallies,
            "partition long, mass long, fingerprints binary, counts binary",
        )
        .repartition(n_tasks, "partition")
        .withColumn("mass", F.expr("sum(mass) OVER (PARTITION BY partition)"))
        .sortWithinPartitions("partition")
    )
    candidates = staged(
        map_rows(
            partial_counts,
            partial(_find_candidates, min_count),
            "partition long, fingerprints binary",
        )
    )
    if (
        candidates.agg(F.sum(F.length("fingerprints"))).first()[0] or 0
    ) <= broadcast_bytes:
        broadcast_candidates = texts.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in candidates.collect()]
        )
        counts = texts.drop("doc_id").mapInArrow(
            partial(_count_all, scanner, broadcast_candidates), COUNT_SCHEMA
        )
    else:
        blocks = _blocks_with_candidates(texts, candidates, scanner, n_tasks)
        counts = blocks.mapInArrow(partial(_count_blocks, scanner), COUNT_SCHEMA)
    grouped = counts.groupBy(
        "lang", "n_words", F.col("phrase").cast("string").alias("phrase")
    )
    return staged(
        grouped.agg(F.sum("count").alias("count")).where(
            f"count >= {min_count:d} OR n_words = 0"
        )
    )


class _EncodedWords:
    """Lowercased, dictionary-encoded words from concatenated texts in one language.

    Code 0 marks an n-gram boundary. The sequence starts and ends with a boundary.
    """

    def __init__(self, lang: str, texts: Iterable[bytes]):
        self.lang = lang
        normalized = (
            b".".join([b"", *texts, b""])
            .lower()
            .translate(BOUNDARY_TO_PERIOD)
            .replace(b".", b" . ")
            .strip()
        )
        words = pc.ascii_split_whitespace(
            pa.array([normalized], pa.large_binary()).view(pa.large_string())
        ).flatten()
        encoded = words.view(pa.large_binary()).dictionary_encode()
        self.vocabulary = encoded.dictionary.cast(pa.binary())
        self.codes = encoded.indices.to_numpy()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        self.hashes = hashes ^ np.uint64(xxh3_64_intdigest(lang.encode()))

    def counted(self, starts: np.ndarray, n_words: int) -> pa.Table:
        """Count each distinct phrase of ``n_words`` words that begins at the given positions."""
        ngrams = pa.table(
            {str(offset): self.codes[starts + offset] for offset in range(n_words)}
        )
        groups = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [self.vocabulary.take(groups[name]) for name in ngrams.column_names]
        return self.as_rows(
            n_words, pc.binary_join_element_wise(*words, b" "), groups["count_all"]
        )

    def as_rows(self, n_words: int, phrases, counts) -> pa.Table:
        constants = {"lang": self.lang, "n_words": pa.scalar(n_words, pa.int32())}
        columns = {
            name: pa.repeat(value, len(phrases)) for name, value in constants.items()
        }
        return pa.table(columns | {"phrase": phrases, "count": counts})


class _Scanner:
    """Runs the fingerprint and exact counting passes over (lang, text) rows."""

    def __init__(self, min_count: int, max_words: int, partitions: int):
        self._min_count = min_count
        self._max_words = max_words
        self.partitions = partitions

    def tallies(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Yield (partition, total count, fingerprints, counts) for each text chunk and hash partition.

        Repeated fingerprints come first, and only their counts are stored. Counts are capped at the threshold,
        so a hot n-gram adds little to its partition's total.
        """
        for chunk in chunk_rows(_split_long_texts(rows), PORTION_BYTES):
            keys = np.concatenate(
                [
                    keys
                    for words in _group_by_language(chunk)
                    for _, keys in self._ngrams(words)
                ]
            )
            keys, counts = np.unique(keys, return_counts=True)
            fingerprints = keys.astype(np.uint32)
            counts = np.minimum(counts, self._min_count).astype(np.uint32)
            partitions, starts = np.unique(keys >> FINGERPRINT_BITS, return_index=True)
            for partition, (start, end) in zip(
                partitions.tolist(), pairwise([*starts, len(keys)]), strict=True
            ):
                hashes = fingerprints[start:end]
                n = counts[start:end]
                yield partition, int(n.sum()), hashes[n > 1].tobytes() + hashes[
                    n == 1
                ].tobytes(), n[n > 1].tobytes()

    def exact_counts(
        self, rows: Iterable[tuple], survivors: pd.Index
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(_split_long_texts(rows), PORTION_BYTES):
            for words in _group_by_language(chunk):
                yield from words.as_rows(
                    0, [b""], [np.count_nonzero(words.codes)]
                ).to_batches()
                for n_words, (starts, _) in enumerate(
                    self._ngrams(words, survivors), start=1
                ):
                    yield from words.counted(starts, n_words).to_batches()

    def _ngrams(
        self, words: _EncodedWords, survivors: pd.Index | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram start positions and keys for each length, shortest first.

        If ``survivors`` is given, include an n-gram only if it and all its prefixes are in that index.
        """
        starts = np.flatnonzero(words.codes)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._max_words):
            codes = words.codes[starts + offset]
            hashes = hashes * HASH_BASE + words.hashes[codes]
            keys = hashes % np.uint64(self.partitions << FINGERPRINT_BITS)
            is_valid = codes != 0
            if survivors is not None:
                is_valid &= survivors.get_indexer(keys) >= 0
            starts = starts[is_valid]
            hashes = hashes[is_valid]
            yield starts, keys[is_valid]


def _split_long_texts(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield (lang, text) rows, splitting texts longer than ``PORTION_BYTES`` at n-gram boundaries."""
    boundary_pattern = re.compile(b"[%s]" % re.escape(BOUNDARY_BYTES))
    for lang, text in rows:
        start = 0
        while boundary := boundary_pattern.search(text, start + PORTION_BYTES):
            yield lang, text[start : boundary.start()]
            start = boundary.end()
        yield lang, text[start:]


def _group_by_language(rows: list[tuple]) -> Iterator[_EncodedWords]:
    for lang, group in groupby(sorted(rows, key=itemgetter(0)), itemgetter(0)):
        yield _EncodedWords(lang, (text for _, text in group))


def _find_candidates(min_count: int, tallies: Iterator[tuple]) -> Iterator[tuple]:
    def decode_summary(fingerprints: bytes, counts: bytes) -> Summary:
        keys = np.frombuffer(fingerprints, np.uint32)
        repeat_counts = np.frombuffer(counts, np.uint32)
        return Summary(
            keys,
            np.concatenate(
                [repeat_counts, np.ones(len(keys) - len(repeat_counts), np.uint32)]
            ),
        )

    for (partition, total_count), group in groupby(tallies, itemgetter(0, 1)):
        merged = summarize(
            (decode_summary(*row[2:]) for row in group),
            capacity=total_count // min_count + 1,
        )
        yield partition, merged.reaching(min_count).tobytes()


def _as_index(survivors: Iterable[tuple]) -> pd.Index:
    """Build an index of unique n-gram keys from (partition, fingerprints) rows."""
    keys = [
        np.frombuffer(fingerprints, np.uint32)
        | np.uint64(partition << FINGERPRINT_BITS)
        for partition, fingerprints in survivors
    ]
    return pd.Index(np.concatenate([np.zeros(0, np.uint64), *keys])).unique()


def _count_all(
    scanner: _Scanner, survivors: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return scanner.exact_counts(iter_rows(batches), _as_index(survivors.value))


def _blocks_with_candidates(
    texts: DataFrame, survivors: DataFrame, scanner: _Scanner, n_tasks: int
) -> DataFrame:
    """Return each block's candidate rows (``partition``, ``fingerprints``) followed by its text rows."""

    def emit_lookups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, group in groupby(rows, itemgetter(0)):
            for partition, _, fingerprints, _ in scanner.tallies(
                row[1:] for row in group
            ):
                yield block, partition, fingerprints

    def resolve_lookups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition, group in groupby(rows, itemgetter(1)):
            candidate_index = pd.Index(np.frombuffer(next(group)[2], np.uint32))
            for block, _, fingerprints in group:
                lookup_keys = np.frombuffer(fingerprints, np.uint32)
                if matched_keys := lookup_keys[
                    candidate_index.get_indexer(lookup_keys) >= 0
                ].tobytes():
                    yield block, partition, matched_keys

    def repartition_and_sort(df: DataFrame, key: str, *sort_columns) -> DataFrame:
        return df.repartition(n_tasks, key).sortWithinPartitions(key, *sort_columns)

    schema = "block long, partition long, fingerprints binary"
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(scanner.partitions))
    blocks = texts.select(block.alias("block"), "lang", "text")
    lookups = map_rows(
        repartition_and_sort(blocks, "block"), emit_lookups, schema
    ).unionByName(survivors, allowMissingColumns=True)
    matches = map_rows(
        repartition_and_sort(lookups, "partition", F.asc_nulls_first("block")),
        resolve_lookups,
        schema,
    )
    return repartition_and_sort(
        matches.unionByName(blocks, allowMissingColumns=True),
        "block",
        F.isnotnull("text"),
    )


def _count_blocks(
    scanner: _Scanner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidates = []
    for (_, has_text), rows in groupby(
        iter_rows(batches), lambda row: (row[0], row[-1] is not None)
    ):
        if has_text:
            yield from scanner.exact_counts(
                (row[3:] for row in rows), _as_index(candidates)
            )
        candidates = [] if has_text else [row[1:3] for row in rows]
