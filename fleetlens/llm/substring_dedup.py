"""Exact substring deduplication across documents, using sharded suffix automata.

Reference text, which later documents may duplicate, is partitioned into size-bounded shards, and each shard
is compiled into a suffix automaton. Documents are probed against the automata to compute matching statistics,
and every maximal match that meets the length threshold is removed.

Probing every shard with every document would be quadratic in corpus size. ``anchors`` identifies candidate
passages and their shards, so each passage is probed only where it can match. The automata are broadcast if an
upper bound on their size allows it. Otherwise each shard is sent only to the tasks that probe it, with hot shards
replicated across many tasks. In that case the shard is shuffled as words, which are far smaller than its automaton.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.anchors import DOCUMENT_KEY, find_candidate_spans, join_spans
from fleetlens.llm.batches import map_rows, get_shuffle_partitions, with_text_bytes
from fleetlens.llm.suffix_automaton import MAX_BYTES_PER_WORD, SuffixAutomaton
from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import staged

PASSAGE_SCHEMA = "shard long, is_reference boolean, doc_id long, edition int, start int, words binary"
MATCH_SCHEMA = "doc_id long, edition int, start int, end int"
RESULT_SCHEMA = "doc_id long, text binary, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
# Probing a word takes about a tenth as long as compiling one.
PROBE_TO_REFERENCE_RATIO = 10


class Passage(NamedTuple):
    """A document's ``words`` from offset ``start``, used either to build a shard's automaton or to probe it."""

    shard: int
    is_reference: bool
    doc_id: int
    edition: int
    start: int
    words: bytes


def remove_duplicate_spans(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 400_000,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove spans of text that already appear in an earlier document.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans`` for every row.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are removed if
    it is part of a run of ``min_words`` words that also occurs in a document with a smaller id. Matching uses the
    original input, and repeats within a single document are kept. Spans are zero-based word ranges ``start:end``.

    Null text is treated as empty, and text is never truncated. Rows with the same id are all returned and are not
    deduplicated against each other. Rows with a null id are excluded from matching and pass through. Other columns
    are ignored, and empty input returns no rows. ``shard_words`` limits the average shard size and
    ``broadcast_bytes`` limits the broadcast size; neither affects the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = with_text_bytes(documents, ["doc_id"])
    if texts.dtypes[0][1] != "bigint":
        texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = texts.select("doc_id", F.hash("text").alias("edition"), "text")
    keyed = texts.filter("doc_id IS NOT NULL")
    matches = _find_matches(
        keyed,
        find_candidate_spans(keyed, min_words),
        min_words,
        shard_words,
        broadcast_bytes,
    )
    doc_matches = matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("matches")
    )
    # Nothing is staged from passage extraction onwards, so extraction and match removal reuse the same shuffle.
    joined = keyed.join(doc_matches, DOCUMENT_KEY, "left").unionByName(
        texts.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return map_rows(joined, _remove_matches, RESULT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _find_matches(
    texts: DataFrame,
    spans: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_bytes: int,
) -> DataFrame:
    def count_words(role: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col(role), F.col("end") - F.col("start"))))

    n_reference_words, n_probe_words = spans.agg(
        count_words("is_reference"), count_words("is_probe")
    ).first()
    n_shards = max(
        math.ceil(n_reference_words / shard_words), get_shuffle_partitions(texts)
    )
    spans = spans.withColumn("shard", F.pmod("home", F.lit(n_shards))).drop("home")
    broadcast_automata = None
    if n_reference_words * MAX_BYTES_PER_WORD <= broadcast_bytes:
        broadcast_automata = _broadcast_automata(texts, spans, broadcast_bytes)
    if broadcast_automata:
        spans = spans.filter("is_probe").drop("is_reference")

    # ``lane`` salts hot shards across tasks: each probe goes to one lane, and references are replicated to all.
    words_per_lane = min(
        shard_words * PROBE_TO_REFERENCE_RATIO,
        1 + n_probe_words // get_shuffle_partitions(texts),
    )
    lanes = staged(
        spans.groupBy("shard").agg(
            F.ceil(count_words("is_probe") / words_per_lane).alias("lanes")
        )
    )
    salt_expr = "if(is_reference, sequence(0, lanes - 1), array(pmod(xxhash64(doc_id, start), lanes)))"
    passages = (
        spread_join(
            map_rows(join_spans(texts, spans), _extract_passages, PASSAGE_SCHEMA),
            lanes.filter("lanes > 0"),
            "shard",
        )
        .withColumn("lane", F.explode(F.expr(salt_expr)))
        .repartition(n_shards + n_probe_words // words_per_lane, "shard", "lane")
        .sortWithinPartitions("shard", F.desc("is_reference"), "doc_id")
    )
    return map_rows(
        passages.select(*Passage._fields),
        partial(_match_probes, broadcast_automata, min_words),
        MATCH_SCHEMA,
    )


def _broadcast_automata(
    texts: DataFrame, spans: DataFrame, max_bytes: int
) -> Broadcast | None:
    """Broadcast each shard's serialized automaton, or return None if long words push the total over ``max_bytes``."""

    def build_automata(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, references in groupby(map(Passage._make, rows), attrgetter("shard")):
            yield shard, _compile_automaton(references).packed()

    references = map_rows(
        join_spans(texts, spans.filter("is_reference").drop("is_probe")),
        _extract_passages,
        PASSAGE_SCHEMA,
    )
    sorted_refs = references.repartition(
        get_shuffle_partitions(texts), "shard"
    ).sortWithinPartitions("shard", "doc_id")
    automata = staged(
        map_rows(sorted_refs, build_automata, "shard long, automaton binary")
    )
    if (automata.agg(F.sum(F.length("automaton"))).first()[0] or 0) > max_bytes:
        return None
    return texts.sparkSession.sparkContext.broadcast(dict(automata.collect()))


def _extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield passages for each document's candidate spans, merging overlapping spans with the same shard and role."""
    for doc_id, edition, text, candidate_spans in rows:
        words = text.split()
        grouped_spans = defaultdict(list)
        for span in candidate_spans:
            for role in filter(span.get, ("is_reference", "is_probe")):
                grouped_spans[span["shard"], role == "is_reference"].append(
                    (span["start"], span["end"])
                )
        for (shard, is_reference), spans in grouped_spans.items():
            for start, end in _merged(spans):
                yield shard, is_reference, doc_id, edition, start, b" ".join(
                    words[start:end]
                )


def _compile_automaton(references: Iterable[Passage]) -> SuffixAutomaton:
    distinct = dict.fromkeys(
        (reference.doc_id, reference.words) for reference in references
    )
    return SuffixAutomaton.compiled(
        (doc_id, words.split()) for doc_id, words in distinct
    )


def _match_probes(
    everywhere: Broadcast | None, min_words: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the maximal matches of each probe.

    ``everywhere`` holds the broadcast automata. If it is None, each shard's references must precede its probes.
    """
    for (shard, is_reference), passages in groupby(
        map(Passage._make, rows), attrgetter("shard", "is_reference")
    ):
        if is_reference:
            automaton = _compile_automaton(passages)
            continue
        if everywhere:
            automaton = SuffixAutomaton.unpacked(everywhere.value[shard])
        for probe in passages:
            for start, end in automaton.maximal_matches(
                probe.words.split(), probe.doc_id, min_words
            ):
                yield probe.doc_id, probe.edition, probe.start + start, probe.start + end


def _remove_matches(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, _, text, matches in rows:
        n_words, spans = len(text.split()), _merged(matches or [])
        if spans:
            leading_whitespace, *tokens = re.findall(rb"\A\s*|\S+\s*", text)
            for start, end in spans:
                tokens[start:end] = [b""] * (end - start)
            text = leading_whitespace + b"".join(tokens)
        yield doc_id, text, n_words, sum(end - start for start, end in spans), spans


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge overlapping or adjacent ones."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
